-- Each airline's mean departure delay score if all its plans left at each full hour.
WITH RECURSIVE inputs AS (
    SELECT plan_id, hour, airline,
        MAP {'airline': airline, 'destination_airport': destination_airport} AS strings,
        MAP {'flight_number': flight_number, 'scheduled_departure': 100 * hour} AS numbers
    FROM (SELECT *, unnest(range(24))::INT AS hour FROM flight_plans)
    WHERE airline IS NOT NULL AND flight_number IS NOT NULL AND destination_airport IS NOT NULL
), nodes AS (
    SELECT *, count_1 / (count_0 + count_1) AS share FROM stored_trees WHERE task = 'departure_delay'
), visits AS (
    SELECT plan_id, hour, unnest(
        (SELECT list({'task': task, 'tree': tree, 'node': node}) FROM nodes WHERE node = 0),
        recursive := true
    )
    FROM inputs
    UNION ALL
    SELECT plan_id, hour, task, tree,
        if(if(kind = 'number', numbers[feature] <= threshold, strings[feature] <> category), left_node, right_node)
    FROM visits JOIN nodes USING (task, tree, node) JOIN inputs USING (plan_id, hour)
    WHERE kind <> 'leaf'
)
SELECT airline, hour AS departure_hour, count(DISTINCT plan_id) AS plans, avg(share) AS mean_probability
FROM visits JOIN nodes USING (task, tree, node) JOIN inputs USING (plan_id, hour)
WHERE kind = 'leaf'
GROUP BY ALL
