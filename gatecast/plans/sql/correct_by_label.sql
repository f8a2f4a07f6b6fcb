-- Correct forecasts per model and true label.
WITH classified AS (
    SELECT *, CASE WHEN prediction > 0.5 AND NOT isnan(prediction) THEN 1 ELSE 0 END AS predicted
    FROM forecasts
)
SELECT task, model, label, count(*) AS correct
FROM classified
WHERE label = predicted
GROUP BY ALL
