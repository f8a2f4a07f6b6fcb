-- Each plan's soft vote under each stored forest, by walking every tree from its root.
WITH RECURSIVE inputs AS (
    SELECT plan_id,
        MAP {
            'airline': airline, 'origin_airport': origin_airport, 'destination_airport': destination_airport
        } AS strings,
        MAP {
            'flight_number': flight_number, 'distance': distance,
            'scheduled_departure': scheduled_departure, 'scheduled_arrival': scheduled_arrival
        } AS numbers
    FROM flight_plans
), nodes AS (
    SELECT *, count_1 / (count_0 + count_1) AS share FROM stored_trees
), visits AS (
    SELECT plan_id, unnest(
        (SELECT list({'task': task, 'tree': tree, 'node': node}) FROM nodes WHERE node = 0),
        recursive := true
    )
    FROM inputs
    UNION ALL
    SELECT plan_id, task, tree,
        if(if(kind = 'number', numbers[feature] <= threshold, strings[feature] <> category), left_node, right_node)
    FROM visits JOIN nodes USING (task, tree, node) JOIN inputs USING (plan_id)
    WHERE kind <> 'leaf'
), complete AS (
    SELECT plan_id, task, bool_and(strings[feature] IS NOT NULL OR numbers[feature] IS NOT NULL) AS has_features
    FROM (
        SELECT *, unnest(
            (SELECT list(DISTINCT {'task': task, 'feature': feature}) FROM nodes WHERE kind <> 'leaf'),
            recursive := true
        )
        FROM inputs
    )
    GROUP BY ALL
)
SELECT plan_id, task,
    sum(share) FILTER (has_features IS NOT FALSE) AS raw_score,
    raw_score / count(*) AS probability,
    (probability > 0.5)::DOUBLE AS prediction
FROM visits JOIN nodes USING (task, tree, node) LEFT JOIN complete USING (plan_id, task)
WHERE kind = 'leaf'
GROUP BY plan_id, task
