-- The state of each delivered file's header.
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
)
SELECT file_name,
    CASE
        WHEN header = expected THEN 'ok'
        WHEN list_sort(header) = list_sort(expected) THEN 'reordered'
        WHEN NOT list_has_any(header, expected) THEN 'no_header'
        ELSE 'different_columns'
    END AS status,
    coalesce(array_to_string([name FOR name IN expected IF NOT list_contains(header, name)], ','), '')
        AS missing_columns,
    count(*) FILTER (NOT is_first AND NOT regexp_full_match(line_text, ' *')) AS data_lines
FROM lines
GROUP BY file_name, header, expected
