-- Disruptions caught in each tenth of a model's forecasts, riskiest first.
WITH judged AS (
    SELECT * FROM forecasts WHERE label IN (0, 1) AND prediction BETWEEN 0 AND 1 AND NOT isnan(prediction)
), placed AS (
    SELECT task, model, label,
        row_number() OVER (PARTITION BY task, model ORDER BY prediction DESC, forecast_id) - 1 AS position,
        count(*) OVER (PARTITION BY task, model) AS all_rows,
        nullif(sum(label) OVER (PARTITION BY task, model), 0) AS all_ones
    FROM judged
), deciles AS (
    SELECT task, model, all_rows, all_ones, (1 + 10 * position // all_rows)::INT AS decile,
        count(*) AS row_count, sum(label)::BIGINT AS ones
    FROM placed
    GROUP BY ALL
)
SELECT task, model, decile, row_count, ones,
    (ones / row_count) / (all_ones / all_rows) AS lift,
    sum(ones) OVER (PARTITION BY task, model ORDER BY decile) / all_ones AS caught_share
FROM deciles
