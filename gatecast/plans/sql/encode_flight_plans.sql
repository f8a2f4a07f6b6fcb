-- The non-zero entries of each plan's arrival feature vector, under the vocabulary of past flights.
WITH flown AS (
    SELECT unnest(range(4)) AS term,
        unnest([
            'airline_' || airline, 'flight_number', 'origin_airport_' || origin_airport, 'scheduled_arrival'
        ]) AS slot_name
    FROM flights
    WHERE airline IS NOT NULL AND flight_number IS NOT NULL
        AND origin_airport IS NOT NULL AND scheduled_arrival IS NOT NULL
), slots AS (
    SELECT slot_name, (row_number() OVER (ORDER BY term, count(*) DESC, slot_name) - 1)::INT AS slot
    FROM flown
    GROUP BY term, slot_name
), planned AS (
    SELECT plan_id,
        unnest([
            'airline_' || airline, 'flight_number', 'origin_airport_' || origin_airport, 'scheduled_arrival'
        ]) AS slot_name,
        unnest([1, flight_number, 1, scheduled_arrival])::DOUBLE AS number
    FROM flight_plans
)
SELECT plan_id, slot, slot_name, coalesce(number, 'NaN'::DOUBLE) AS value
FROM planned JOIN slots USING (slot_name)
WHERE number IS DISTINCT FROM 0
