-- Each plan's departure delay score, split into the base rate and a contribution per feature.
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
    WHERE airline IS NOT NULL AND flight_number IS NOT NULL
        AND destination_airport IS NOT NULL AND scheduled_departure IS NOT NULL
), nodes AS (
    SELECT *, count_1 / (count_0 + count_1) AS share FROM stored_trees WHERE task = 'departure_delay'
), visits AS (
    SELECT plan_id, unnest(
        (SELECT list({'task': task, 'tree': tree, 'node': node, 'parent': node}) FROM nodes WHERE node = 0),
        recursive := true
    )
    FROM inputs
    UNION ALL
    SELECT plan_id, task, tree,
        if(if(kind = 'number', numbers[feature] <= threshold, strings[feature] <> category), left_node, right_node),
        node
    FROM visits JOIN nodes USING (task, tree, node) JOIN inputs USING (plan_id)
    WHERE kind <> 'leaf'
), steps AS (
    SELECT plan_id, tree, above.feature AS split_on, below.share - above.share AS credit,
        unnest(['airline', 'flight_number', 'destination_airport', 'scheduled_departure']) AS feature
    FROM visits
        JOIN nodes AS below USING (tree, node)
        JOIN (SELECT tree, node AS parent, feature, share FROM nodes) AS above USING (tree, parent)
)
SELECT plan_id, feature,
    (SELECT avg(share) FROM nodes WHERE node = 0) AS base_rate,
    sum(if(split_on = feature, credit, 0)) / count(DISTINCT tree) AS contribution
FROM steps
GROUP BY plan_id, feature
