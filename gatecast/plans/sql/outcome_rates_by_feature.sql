-- Each task's rate of label 1 by airline, airport and hour of departure.
WITH per_task AS (
    SELECT *, floor(scheduled_departure / 100)::BIGINT::VARCHAR AS departure_hour,
        unnest(['cancellation', 'departure_delay', 'arrival_delay']) AS task,
        unnest([cancelled, departure_delay_index, arrival_delay_index]) AS label
    FROM flights
), per_feature AS (
    SELECT task, label,
        unnest(['airline', 'origin_airport', 'destination_airport', 'departure_hour']) AS feature,
        unnest([airline, origin_airport, destination_airport, departure_hour]) AS value
    FROM per_task
)
SELECT task, feature, value, count(*) AS labelled_rows, sum(label)::BIGINT AS ones, avg(label) AS rate
FROM per_feature
WHERE label IN (0, 1) AND value IS NOT NULL
GROUP BY ALL
