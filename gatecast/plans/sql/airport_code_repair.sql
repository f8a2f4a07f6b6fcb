-- The airport that each five-digit code stands for, by the votes of its services.
WITH mentions AS (
    SELECT airline, flight_number, scheduled_departure, 'from' AS side, origin_airport AS value FROM flights
    UNION ALL
    SELECT airline, flight_number, scheduled_departure, 'to', destination_airport FROM flights
), names AS (
    SELECT airline, flight_number, scheduled_departure, side, value AS airport
    FROM mentions
    WHERE NOT regexp_full_match(value, '[0-9]{5}')
    GROUP BY airline, flight_number, scheduled_departure, side, value
    QUALIFY row_number() OVER (
        PARTITION BY airline, flight_number, scheduled_departure, side ORDER BY count(*) DESC, value) = 1
), ballots AS (
    SELECT value AS code, airport, count(*) AS occurrences, count(airport) AS votes
    FROM mentions LEFT JOIN names USING (airline, flight_number, scheduled_departure, side)
    WHERE regexp_full_match(value, '[0-9]{5}')
    GROUP BY ALL
)
SELECT code, first(airport ORDER BY votes DESC, airport) AS airport, sum(occurrences)::BIGINT AS occurrences,
    sum(votes)::BIGINT AS votes, max(votes) AS airport_votes
FROM ballots
GROUP BY code
