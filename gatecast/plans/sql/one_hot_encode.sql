-- The indicator that each flight's airline and airports set; the rarest value sets none.
WITH flown AS (
    SELECT flight_id, unnest(['airline', 'origin_airport', 'destination_airport']) AS feature,
        unnest([airline, origin_airport, destination_airport]) AS category
    FROM flights
), vocabulary AS (
    SELECT feature, category, count(*) AS row_count,
        (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT AS category_index
    FROM flown
    WHERE category IS NOT NULL
    GROUP BY feature, category
), widths AS (
    SELECT feature, max(category_index) AS width FROM vocabulary GROUP BY ALL
)
SELECT flight_id, feature, width, nullif(category_index, width) AS hot_slot
FROM flown JOIN vocabulary USING (feature, category) JOIN widths USING (feature)
