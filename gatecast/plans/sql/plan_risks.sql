-- Each plan's three risks under the stored logistic models, and whether any is above one half.
WITH inputs AS (
    SELECT plan_id,
        MAP {
            'airline': airline, 'origin_airport': origin_airport, 'destination_airport': destination_airport
        } AS strings,
        MAP {
            'flight_number': flight_number, 'distance': distance,
            'scheduled_departure': scheduled_departure, 'scheduled_arrival': scheduled_arrival
        } AS numbers
    FROM flight_plans
), parts AS (
    SELECT plan_id, task, feature,
        CASE
            WHEN feature = 'intercept' THEN 1
            WHEN map_contains(strings, feature) THEN (strings[feature] = category)::INT
            ELSE numbers[feature]
        END * weight AS part
    FROM (SELECT *, unnest((SELECT list(w) FROM stored_weights AS w), recursive := true) FROM inputs)
), margins AS (
    SELECT plan_id, task, if(count(part) = count(*), sum(part ORDER BY feature), NULL) AS margin,
        1 / (1 + exp(-margin)) AS probability
    FROM parts
    WHERE part IS DISTINCT FROM 0 OR feature = 'intercept'
    GROUP BY plan_id, task
)
SELECT plan_id,
    max(probability) FILTER (task = 'cancellation') AS cancellation_risk,
    max(probability) FILTER (task = 'departure_delay') AS departure_delay_risk,
    max(probability) FILTER (task = 'arrival_delay') AS arrival_delay_risk,
    coalesce(max(probability) > 0.5, false) AS alert
FROM margins
GROUP BY ALL
