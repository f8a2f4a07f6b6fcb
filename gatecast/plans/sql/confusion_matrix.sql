-- Each model's 2 by 2 matrix of predicted class against label.
WITH classified AS (
    SELECT *, CASE WHEN prediction > 0.5 AND NOT isnan(prediction) THEN 1 ELSE 0 END AS predicted
    FROM forecasts
)
SELECT task, model, class AS predicted,
    count(*) FILTER (label = 0 AND c.predicted = class) AS y_is_0,
    count(*) FILTER (label = 1 AND c.predicted = class) AS y_is_1
FROM (SELECT *, unnest([0, 1]) AS class FROM classified) AS c
GROUP BY task, model, class
