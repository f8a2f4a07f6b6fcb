-- Late arrivals that each model missed, by their main cause.
WITH classified AS (
    SELECT *, CASE WHEN prediction > 0.5 AND NOT isnan(prediction) THEN 1 ELSE 0 END AS predicted
    FROM forecasts
)
SELECT model,
    CASE greatest(1, air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay)
        WHEN air_system_delay THEN 'air_system_delay'
        WHEN security_delay THEN 'security_delay'
        WHEN airline_delay THEN 'airline_delay'
        WHEN late_aircraft_delay THEN 'late_aircraft_delay'
        WHEN weather_delay THEN 'weather_delay'
        ELSE 'unknown'
    END AS cause,
    count(*) AS late_rows,
    count(*) FILTER (predicted = 0) AS missed,
    coalesce(sum(arrival_delay) FILTER (predicted = 0), 0)::BIGINT AS missed_minutes
FROM classified JOIN flights USING (flight_id)
WHERE task = 'arrival_delay' AND label = 1
GROUP BY ALL
