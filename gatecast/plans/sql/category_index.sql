-- Airlines and airports, numbered by descending frequency.
WITH flown AS (
    SELECT unnest(['airline', 'origin_airport', 'destination_airport']) AS feature,
        unnest([airline, origin_airport, destination_airport]) AS category
    FROM flights
), vocabulary AS (
    SELECT feature, category, count(*) AS row_count,
        (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT AS category_index
    FROM flown
    WHERE category IS NOT NULL
    GROUP BY feature, category
)
SELECT * FROM vocabulary
