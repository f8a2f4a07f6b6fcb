-- The fifty flights with the smallest ids.
SELECT * FROM flights ORDER BY flight_id LIMIT 50
