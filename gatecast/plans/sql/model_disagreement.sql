-- Per task, how often the latest forest and logistic forecasts of a flight are right.
WITH classified AS (
    SELECT *, CASE WHEN prediction > 0.5 AND NOT isnan(prediction) THEN 1 ELSE 0 END AS predicted
    FROM forecasts
), latest AS (
    SELECT *, predicted = label AS is_right
    FROM classified
    QUALIFY row_number() OVER (PARTITION BY flight_id, task, model ORDER BY scored_at DESC, forecast_id DESC) = 1
)
SELECT task,
    count(*) AS pairs,
    count(*) FILTER (f.is_right AND l.is_right) AS both_right,
    count(*) FILTER (f.is_right AND NOT l.is_right) AS only_forest,
    count(*) FILTER (NOT f.is_right AND l.is_right) AS only_logistic,
    count(*) FILTER (NOT f.is_right AND NOT l.is_right) AS both_wrong,
    (only_forest - only_logistic) ** 2 / nullif(only_forest + only_logistic, 0) AS chi_square
FROM latest AS f JOIN latest AS l USING (flight_id, task, label)
WHERE f.model = 'forest' AND l.model = 'logistic' AND label IN (0, 1)
GROUP BY task
