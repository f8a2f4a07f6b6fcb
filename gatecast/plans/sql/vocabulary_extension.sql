-- The numbering of the flights' values, followed by the values that only plans have.
WITH flown AS (
    SELECT unnest(['airline', 'origin_airport', 'destination_airport']) AS feature,
        unnest([airline, origin_airport, destination_airport]) AS category
    FROM flights
), planned AS (
    SELECT unnest(['airline', 'origin_airport', 'destination_airport']) AS feature,
        unnest([airline, origin_airport, destination_airport]) AS category
    FROM flight_plans
), counts AS (
    SELECT feature, category, sum(is_flown) AS flown_rows, count(*) AS row_count
    FROM (SELECT *, 1 AS is_flown FROM flown UNION ALL SELECT *, 0 FROM planned)
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT feature, category,
    (row_number() OVER (
        PARTITION BY feature ORDER BY flown_rows DESC, if(flown_rows = 0, row_count, 0) DESC, category
    ) - 1)::INT AS category_index,
    row_count,
    flown_rows = 0 AS is_new
FROM counts
