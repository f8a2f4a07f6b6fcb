-- Each model's ROC area, from the mean ranks of its label 1 rows, and its average precision.
WITH judged AS (
    SELECT * FROM forecasts WHERE label IN (0, 1) AND prediction BETWEEN 0 AND 1 AND NOT isnan(prediction)
), ranked AS (
    SELECT task, model, label,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
        avg(label) OVER (PARTITION BY task, model ORDER BY prediction DESC) AS precision_here
    FROM judged
    WINDOW rising AS (PARTITION BY task, model ORDER BY prediction)
)
SELECT task, model,
    count(*) FILTER (label = 1) AS ones,
    count(*) FILTER (label = 0) AS zeros,
    (sum(mean_rank * label) - ones * (ones + 1) / 2) / nullif(ones * zeros, 0) AS auc,
    avg(precision_here) FILTER (label = 1) AS average_precision
FROM ranked
GROUP BY task, model
