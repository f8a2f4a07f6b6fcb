-- The forecasts whose class equals their label.
WITH classified AS (
    SELECT *, CASE WHEN prediction > 0.5 AND NOT isnan(prediction) THEN 1 ELSE 0 END AS predicted
    FROM forecasts
)
SELECT forecast_id, flight_id, task, model, label, predicted::DOUBLE AS binarized_prediction
FROM classified
WHERE label = predicted
