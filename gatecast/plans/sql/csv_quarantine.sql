-- The delivered lines that a tolerant read would change, and why.
WITH lines AS (
    SELECT *, line_no = min(line_no) OVER whole_file AS is_first,
        string_split(lower(arg_min(line_text, line_no) OVER whole_file), ',') AS header,
        [
            'year', 'month', 'day', 'day_of_week', 'airline', 'flight_number', 'tail_number',
            'origin_airport', 'destination_airport', 'scheduled_departure', 'departure_time',
            'departure_delay', 'departure_delay_index', 'taxi_out', 'wheels_off', 'scheduled_time',
            'elapsed_time', 'air_time', 'distance', 'wheels_on', 'taxi_in', 'scheduled_arrival',
            'arrival_time', 'arrival_delay', 'arrival_delay_index', 'diverted', 'cancelled',
            'cancellation_reason', 'air_system_delay', 'security_delay', 'airline_delay',
            'late_aircraft_delay', 'weather_delay'
        ] AS expected
    FROM flight_lines
    WINDOW whole_file AS (PARTITION BY file_name)
), split AS (
    SELECT *, [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^,"])*),', 1)
    ] AS fields
    FROM lines
    WHERE NOT regexp_full_match(line_text, ' *') AND NOT (is_first AND header = expected)
), checked AS (
    SELECT *, [
        expected[i] FOR i IN range(1, 34)
        IF expected[i] NOT IN ('airline', 'tail_number', 'origin_airport', 'destination_airport')
            AND fields[i] IS NOT NULL
            AND NOT (regexp_full_match(fields[i], '[+-]?[0-9]+') AND try_cast(fields[i] AS INT) IS NOT NULL)
    ][1] AS first_bad
    FROM split
)
SELECT line_id, file_name, line_no,
    CASE
        WHEN header <> expected THEN 'bad_header'
        WHEN len(fields) < 33 THEN 'too_few_fields'
        WHEN len(fields) > 33 THEN 'too_many_fields'
        WHEN first_bad IS NOT NULL THEN 'bad_integer'
    END AS reason,
    if(reason = 'bad_integer', first_bad, NULL) AS bad_column
FROM checked
WHERE reason IS NOT NULL
