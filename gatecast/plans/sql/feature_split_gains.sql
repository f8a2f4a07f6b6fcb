-- The single split of each column that best separates late departures, by Gini gain.
WITH counts AS (
    SELECT feature, value, count(*) AS n, sum(label) AS ones,
        feature IN ('airline', 'origin_airport', 'destination_airport') AS is_string
    FROM (
        UNPIVOT (
            SELECT departure_delay_index AS label, airline, origin_airport, destination_airport,
                COLUMNS(['month', 'day_of_week', 'flight_number', 'scheduled_departure', 'distance'])::VARCHAR
            FROM flights
            WHERE departure_delay_index IN (0, 1)
        ) ON COLUMNS(* EXCLUDE (label)) INTO NAME feature VALUE value
    )
    GROUP BY feature, value
), sides AS (
    SELECT feature, value,
        sum(n) OVER whole AS used_rows,
        sum(ones) OVER whole AS all_ones,
        if(is_string, n, sum(n) OVER rising) AS left_rows,
        if(is_string, ones, sum(ones) OVER rising) AS left_ones
    FROM counts
    WINDOW whole AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY try_cast(value AS BIGINT))
), shares AS (
    SELECT *, all_ones / used_rows AS p, left_ones / left_rows AS p_left,
        (all_ones - left_ones) / (used_rows - left_rows) AS p_right, left_rows / used_rows AS w
    FROM sides
    WHERE left_rows < used_rows
)
SELECT feature, used_rows::BIGINT AS used_rows, value AS split_value,
    2 * p * (1 - p) - w * 2 * p_left * (1 - p_left) - (1 - w) * 2 * p_right * (1 - p_right) AS gain
FROM shares
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY gain DESC, value) = 1
