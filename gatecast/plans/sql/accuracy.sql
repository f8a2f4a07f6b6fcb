-- Each model's accuracy on the forecasts with label 0 or 1.
WITH classified AS (
    SELECT *, CASE WHEN prediction > 0.5 AND NOT isnan(prediction) THEN 1 ELSE 0 END AS predicted
    FROM forecasts
)
SELECT task, model,
    count(*) FILTER (label IN (0, 1)) AS judged_rows,
    100 * avg((label = predicted)::INT) FILTER (label IN (0, 1)) AS accuracy_pct
FROM classified
GROUP BY ALL
