-- Each model's confusion cells under its task's positive label.
WITH classified AS (
    SELECT *, CASE WHEN prediction > 0.5 AND NOT isnan(prediction) THEN 1 ELSE 0 END AS predicted
    FROM forecasts
)
SELECT task, model, positive_label,
    count(*) FILTER (label = positive_label AND predicted = positive_label) AS tp,
    count(*) FILTER (label = 1 - positive_label AND predicted = positive_label) AS fp,
    count(*) FILTER (label = positive_label AND predicted <> positive_label) AS fn,
    count(*) FILTER (label = 1 - positive_label AND predicted <> positive_label) AS tn
FROM (SELECT *, (task = 'cancellation')::INT AS positive_label FROM classified)
GROUP BY ALL
