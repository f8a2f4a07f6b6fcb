-- Each model's confusion cells at every whole percentage threshold.
WITH classified AS (
    SELECT *, (task = 'cancellation')::INT AS positive_label,
        CASE WHEN prediction > threshold_pct / 100 AND NOT isnan(prediction) THEN 1 ELSE 0 END AS predicted
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM forecasts WHERE label IN (0, 1))
)
SELECT task, model, threshold_pct,
    count(*) FILTER (label = positive_label AND predicted = positive_label) AS tp,
    count(*) FILTER (label = 1 - positive_label AND predicted = positive_label) AS fp,
    count(*) FILTER (label = positive_label AND predicted <> positive_label) AS fn,
    count(*) FILTER (label = 1 - positive_label AND predicted <> positive_label) AS tn,
    100 * avg((label = predicted)::INT) AS accuracy_pct
FROM classified
GROUP BY ALL
