-- Each model's twenty slices with the most errors beyond its overall error share.
WITH judged AS (
    SELECT *, CASE WHEN prediction > 0.5 AND NOT isnan(prediction) THEN 1 ELSE 0 END AS predicted
    FROM forecasts
    WHERE label IN (0, 1)
), used AS (
    SELECT * FROM judged JOIN flights USING (flight_id)
), totals AS (
    SELECT task, model, count(*) AS all_rows, count(*) FILTER (label <> predicted) AS all_errors
    FROM used
    GROUP BY ALL
), slices AS (
    SELECT task, model, airline, origin_airport, destination_airport, day_of_week,
        4 - bit_count(grouping(airline, origin_airport, destination_airport, day_of_week)) AS fixed,
        count(*) AS judged_rows,
        count(*) FILTER (label <> predicted) AS errors
    FROM used
    GROUP BY task, model, CUBE (airline, origin_airport, destination_airport, day_of_week)
)
SELECT task, model,
    row_number() OVER (
        PARTITION BY task, model
        ORDER BY errors * all_rows - judged_rows * all_errors DESC, airline NULLS FIRST,
            origin_airport NULLS FIRST, destination_airport NULLS FIRST, day_of_week NULLS FIRST
    )::INT AS place,
    airline, origin_airport, destination_airport, day_of_week, judged_rows, errors,
    errors - judged_rows * all_errors / all_rows AS excess_errors
FROM slices JOIN totals USING (task, model)
WHERE fixed BETWEEN 1 AND 3
    AND fixed = list_count([airline, origin_airport, destination_airport, day_of_week::VARCHAR])
QUALIFY place <= 20
