-- Each model's errors by airline, origin airport and route.
WITH judged AS (
    SELECT *, CASE WHEN prediction > 0.5 AND NOT isnan(prediction) THEN 1 ELSE 0 END AS predicted
    FROM forecasts
    WHERE label IN (0, 1)
), segmented AS (
    SELECT task, model, label, predicted,
        unnest(['airline', 'origin_airport', 'route']) AS dimension,
        unnest([airline, origin_airport, origin_airport || '-' || destination_airport]) AS segment
    FROM judged JOIN flights USING (flight_id)
)
SELECT task, model, dimension, segment,
    count(*) AS judged_rows,
    count(*) FILTER (label = 1 AND predicted = 0) AS missed,
    count(*) FILTER (label = 0 AND predicted = 1) AS false_alarms,
    100 * avg((label = predicted)::INT) AS accuracy_pct
FROM segmented
WHERE segment IS NOT NULL
GROUP BY ALL
