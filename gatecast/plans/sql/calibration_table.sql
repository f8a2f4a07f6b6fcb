-- Mean forecast against observed rate, in ten bands of probability.
WITH judged AS (
    SELECT * FROM forecasts WHERE label IN (0, 1) AND prediction BETWEEN 0 AND 1 AND NOT isnan(prediction)
)
SELECT task, model, least(floor(10 * prediction), 9)::INT AS band,
    count(*) AS row_count,
    avg(prediction) AS mean_prediction,
    avg(label) AS observed_rate,
    avg((prediction - label) ** 2) AS brier
FROM judged
GROUP BY ALL
