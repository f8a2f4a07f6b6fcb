-- Each forecast's label after filling pending ones from the flight's outcome.
WITH looked_up AS (
    SELECT forecast_id, label AS logged,
        CASE task
            WHEN 'cancellation' THEN cancelled
            WHEN 'departure_delay' THEN departure_delay_index
            WHEN 'arrival_delay' THEN arrival_delay_index
        END AS outcome
    FROM forecasts LEFT JOIN flights USING (flight_id)
)
SELECT forecast_id,
    coalesce(logged, if(outcome IN (0, 1), outcome, NULL)) AS label,
    CASE WHEN logged IS NOT NULL THEN 'kept' WHEN outcome IN (0, 1) THEN 'filled' ELSE 'pending' END AS action
FROM looked_up
