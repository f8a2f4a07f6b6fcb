-- The flights into and out of the airport with the most departures.
SELECT *
FROM flights
WHERE (
    SELECT origin_airport
    FROM flights
    WHERE origin_airport IS NOT NULL
    GROUP BY ALL
    ORDER BY count(*) DESC, origin_airport
    LIMIT 1
) IN (origin_airport, destination_airport)
