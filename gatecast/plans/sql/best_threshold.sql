-- Each model's cutoff with the highest F1 for label 1.
WITH judged AS (
    SELECT * FROM forecasts WHERE label IN (0, 1) AND prediction BETWEEN 0 AND 1 AND NOT isnan(prediction)
), candidates AS (
    SELECT DISTINCT task, model, prediction AS cutoff,
        count(*) OVER from_top AS flagged,
        (sum(label) OVER from_top)::BIGINT AS caught,
        sum(label) OVER (PARTITION BY task, model) AS ones
    FROM judged
    WINDOW from_top AS (PARTITION BY task, model ORDER BY prediction DESC)
)
SELECT task, model, cutoff, flagged, caught, 2 * caught / (flagged + ones) AS f1
FROM candidates
WHERE ones > 0
QUALIFY row_number() OVER (PARTITION BY task, model ORDER BY f1 DESC, cutoff DESC) = 1
