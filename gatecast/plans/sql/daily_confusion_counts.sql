-- Each model's confusion cells and accuracy per day of scoring.
WITH judged AS (
    SELECT *, CASE WHEN prediction > 0.5 AND NOT isnan(prediction) THEN 1 ELSE 0 END AS predicted
    FROM forecasts
    WHERE label IN (0, 1)
)
SELECT task, model, scored_at::DATE AS score_date,
    count(*) FILTER (label = positive_label AND predicted = positive_label) AS tp,
    count(*) FILTER (label = 1 - positive_label AND predicted = positive_label) AS fp,
    count(*) FILTER (label = positive_label AND predicted <> positive_label) AS fn,
    count(*) FILTER (label = 1 - positive_label AND predicted <> positive_label) AS tn,
    100 * avg((label = predicted)::INT) AS accuracy_pct
FROM (SELECT *, (task = 'cancellation')::INT AS positive_label FROM judged)
GROUP BY ALL
