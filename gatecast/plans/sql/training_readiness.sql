-- Each task's usable and unusable rows, and whether it can be trained.
WITH per_task AS (
    SELECT airline,
        unnest(['cancellation', 'departure_delay', 'arrival_delay']) AS task,
        unnest([cancelled, departure_delay_index, arrival_delay_index]) AS label,
        unnest([destination_airport, destination_airport, origin_airport]) AS airport,
        unnest([
            [flight_number, scheduled_departure, distance],
            [flight_number, scheduled_departure],
            [flight_number, scheduled_arrival]
        ]) AS numbers
    FROM flights
), flagged AS (
    SELECT *,
        airline IS NOT NULL AND airport IS NOT NULL AND list_count(numbers) = len(numbers) AS complete,
        complete AND coalesce(label IN (0, 1), false) AS usable
    FROM per_task
)
SELECT task,
    count(*) FILTER (NOT complete) AS missing_feature_rows,
    count(*) FILTER (complete AND NOT usable) AS bad_label_rows,
    count(*) FILTER (usable) AS usable_rows,
    count(*) FILTER (usable AND label = 1) AS ones,
    count(DISTINCT airline) FILTER (usable) AS airlines,
    count(DISTINCT airport) FILTER (usable) AS airports,
    ones > 0 AND ones < usable_rows AND airlines > 1 AND airports > 1 AS trainable
FROM flagged
GROUP BY task
