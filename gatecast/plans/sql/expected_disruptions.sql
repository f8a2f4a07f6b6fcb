-- The expected number of disruptions per task, airport and day, and its standard deviation.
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
), dated AS (
    SELECT plan_id, origin_airport, try(make_date(year, month, day)) AS flight_date
    FROM flight_plans
    WHERE year BETWEEN 1 AND 9999 AND origin_airport IS NOT NULL
)
SELECT task, origin_airport, flight_date,
    count(*) AS plans,
    sum(probability) AS expected,
    sqrt(sum(probability * (1 - probability))) AS std_dev
FROM margins JOIN dated USING (plan_id)
WHERE margin IS NOT NULL AND flight_date IS NOT NULL
GROUP BY ALL
