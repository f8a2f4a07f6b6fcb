-- Each model's wrong and correct forecasts among those with label 1.
WITH classified AS (
    SELECT *, CASE WHEN prediction > 0.5 AND NOT isnan(prediction) THEN 1 ELSE 0 END AS predicted
    FROM forecasts
)
SELECT task, model,
    count(*) FILTER (label = 1 AND predicted = 0) AS errors,
    count(*) FILTER (label = 1 AND predicted = 1) AS correct
FROM classified
GROUP BY ALL
