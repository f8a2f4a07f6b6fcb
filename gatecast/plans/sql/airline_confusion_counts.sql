-- Each airline's confusion cells, from arrival forecasts and the latest report within a week of filing.
WITH inputs AS (
    SELECT plan_id,
        MAP {
            'airline': airline, 'origin_airport': origin_airport, 'destination_airport': destination_airport
        } AS strings,
        MAP {
            'flight_number': flight_number, 'distance': distance,
            'scheduled_departure': scheduled_departure, 'scheduled_arrival': scheduled_arrival
        } AS numbers
    FROM flight_plans
), parts AS (
    SELECT plan_id, task, feature,
        CASE
            WHEN feature = 'intercept' THEN 1
            WHEN map_contains(strings, feature) THEN (strings[feature] = category)::INT
            ELSE numbers[feature]
        END * weight AS part
    FROM (SELECT *, unnest((SELECT list(w) FROM stored_weights AS w), recursive := true) FROM inputs)
), margins AS (
    SELECT plan_id, task, if(count(part) = count(*), sum(part ORDER BY feature), NULL) AS margin,
        1 / (1 + exp(-margin)) AS probability
    FROM parts
    WHERE part IS DISTINCT FROM 0 OR feature = 'intercept'
    GROUP BY plan_id, task
), matched AS (
    SELECT airline, margin > 0 AS predicts_late, withdrawn, arrival_delay_index AS label
    FROM flight_plans JOIN margins USING (plan_id) JOIN outcome_reports USING (plan_id)
    WHERE task = 'arrival_delay' AND margin IS NOT NULL
        AND reported_at BETWEEN filed_at AND filed_at + INTERVAL 7 DAYS
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT airline,
    count(*) FILTER (label = 0 AND NOT predicts_late) AS tp,
    count(*) FILTER (label = 1 AND NOT predicts_late) AS fp,
    count(*) FILTER (label = 0 AND predicts_late) AS fn,
    count(*) FILTER (label = 1 AND predicts_late) AS tn
FROM matched
WHERE NOT withdrawn AND label IN (0, 1)
GROUP BY ALL
