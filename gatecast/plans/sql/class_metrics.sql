-- Precision, recall and F1 for each model and class.
WITH judged AS (
    SELECT *, CASE WHEN prediction > 0.5 AND NOT isnan(prediction) THEN 1 ELSE 0 END AS predicted
    FROM forecasts
    WHERE label IN (0, 1)
), counts AS (
    SELECT task, model, class, count(*) AS all_rows,
        count(*) FILTER (label = class) AS actual_rows,
        count(*) FILTER (predicted = class) AS predicted_rows,
        count(*) FILTER (label = class AND predicted = class) AS hits
    FROM (SELECT *, unnest([0, 1]) AS class FROM judged)
    GROUP BY ALL
)
SELECT task, model, class AS label, actual_rows, predicted_rows, hits,
    hits / nullif(predicted_rows, 0) AS class_precision,
    hits / nullif(actual_rows, 0) AS class_recall,
    2 * hits / nullif(actual_rows + predicted_rows, 0) AS f1,
    100 * actual_rows / all_rows AS guess_accuracy_pct
FROM counts
