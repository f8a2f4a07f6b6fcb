-- The non-zero entries of each complete flight's cancellation feature vector.
WITH entries AS (
    SELECT flight_id, cancelled::DOUBLE AS label,
        unnest(range(5)) AS term,
        unnest([true, false, true, false, false]) AS is_indicator,
        unnest([
            'airline_' || airline, 'flight_number', 'destination_airport_' || destination_airport,
            'scheduled_departure', 'distance'
        ]) AS slot_name,
        unnest([1, flight_number, 1, scheduled_departure, distance])::DOUBLE AS value
    FROM flights
    WHERE airline IS NOT NULL AND flight_number IS NOT NULL AND destination_airport IS NOT NULL
        AND scheduled_departure IS NOT NULL AND distance IS NOT NULL
), kept AS (
    SELECT term, slot_name, count(*) AS row_count
    FROM entries
    GROUP BY term, is_indicator, slot_name
    QUALIFY NOT is_indicator OR row_number() OVER (PARTITION BY term ORDER BY count(*), slot_name DESC) > 1
), slots AS (
    SELECT slot_name, (row_number() OVER (ORDER BY term, row_count DESC, slot_name) - 1)::INT AS slot FROM kept
)
SELECT flight_id, slot, slot_name, value, label
FROM entries JOIN slots USING (slot_name)
WHERE value <> 0
