-- The population stability index of planned flights against past ones.
WITH bucketed AS (
    SELECT plan_id IS NOT NULL AS is_plan,
        unnest(['airline', 'origin_airport', 'destination_airport', 'departure_hour', 'distance_band'])
            AS feature,
        unnest([
            airline, origin_airport, destination_airport,
            floor(scheduled_departure / 100)::BIGINT::VARCHAR, floor(distance / 250)::BIGINT::VARCHAR
        ]) AS bucket
    FROM (FROM flights UNION ALL BY NAME FROM flight_plans)
), counts AS (
    SELECT feature, count(*) FILTER (NOT is_plan) AS flown, count(*) FILTER (is_plan) AS planned
    FROM bucketed
    GROUP BY feature, bucket
), shares AS (
    SELECT *,
        (flown + 0.5) / sum(flown + 0.5) OVER (PARTITION BY feature) AS p,
        (planned + 0.5) / sum(planned + 0.5) OVER (PARTITION BY feature) AS q
    FROM counts
)
SELECT feature,
    count(*) AS buckets,
    count(*) FILTER (flown = 0) AS new_buckets,
    coalesce(sum(planned) FILTER (flown = 0), 0)::BIGINT AS new_rows,
    sum((q - p) * ln(q / p)) AS psi
FROM shares
GROUP BY ALL
