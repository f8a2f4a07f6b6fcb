-- Each model's accuracy over the 28 calendar days up to each day of scoring.
WITH judged AS (
    SELECT *, CASE WHEN prediction > 0.5 AND NOT isnan(prediction) THEN 1 ELSE 0 END AS predicted
    FROM forecasts
    WHERE label IN (0, 1)
)
SELECT DISTINCT task, model, score_date,
    count(*) OVER (PARTITION BY task, model, score_date) AS day_rows,
    count(*) OVER four_weeks AS window_rows,
    100 * avg((label = predicted)::INT) OVER four_weeks AS window_accuracy_pct,
    100 * (0.5 + abs(avg(label::INT) OVER four_weeks - 0.5)) AS window_majority_pct
FROM (SELECT *, scored_at::DATE AS score_date FROM judged)
WINDOW four_weeks AS (
    PARTITION BY task, model ORDER BY score_date RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW
)
