-- The recorded flights that reach each leaf of the stored forests, and the leaf's share with them added.
WITH RECURSIVE inputs AS (
    SELECT flight_id,
        MAP {
            'cancellation': cancelled, 'departure_delay': departure_delay_index,
            'arrival_delay': arrival_delay_index
        } AS labels,
        MAP {
            'airline': airline, 'origin_airport': origin_airport, 'destination_airport': destination_airport
        } AS strings,
        MAP {
            'flight_number': flight_number, 'distance': distance,
            'scheduled_departure': scheduled_departure, 'scheduled_arrival': scheduled_arrival
        } AS numbers
    FROM flights
), nodes AS (
    SELECT *, count_1 / (count_0 + count_1) AS share FROM stored_trees
), visits AS (
    SELECT flight_id, unnest(
        (SELECT list({'task': task, 'tree': tree, 'node': node}) FROM nodes WHERE node = 0),
        recursive := true
    )
    FROM inputs
    UNION ALL
    SELECT flight_id, task, tree,
        if(if(kind = 'number', numbers[feature] <= threshold, strings[feature] <> category), left_node, right_node)
    FROM visits JOIN nodes USING (task, tree, node) JOIN inputs USING (flight_id)
    WHERE kind <> 'leaf'
), complete AS (
    SELECT flight_id, task, bool_and(strings[feature] IS NOT NULL OR numbers[feature] IS NOT NULL) AS has_features
    FROM (
        SELECT *, unnest(
            (SELECT list(DISTINCT {'task': task, 'feature': feature}) FROM nodes WHERE kind <> 'leaf'),
            recursive := true
        )
        FROM inputs
    )
    GROUP BY ALL
), arrivals AS (
    SELECT task, tree, node, labels[task] AS label
    FROM visits JOIN inputs USING (flight_id) LEFT JOIN complete USING (flight_id, task)
    WHERE has_features IS NOT FALSE
)
SELECT task, tree, node,
    count(*) FILTER (label = 0) AS new_0,
    count(*) FILTER (label = 1) AS new_1,
    (count_1 + new_1) / (count_0 + count_1 + new_0 + new_1) AS share
FROM stored_trees LEFT JOIN arrivals USING (task, tree, node)
WHERE kind = 'leaf'
GROUP BY task, tree, node, count_0, count_1
