-- The airlines and airports in plans that a task's stored model has no weight for.
WITH planned AS (
    SELECT plan_id, filed_at, unnest(['airline', 'origin_airport', 'destination_airport']) AS feature,
        unnest([airline, origin_airport, destination_airport]) AS category
    FROM flight_plans
)
SELECT task, feature, category, count(*) AS plans, first(plan_id ORDER BY filed_at, plan_id) AS first_plan_id
FROM planned
    JOIN (SELECT DISTINCT task, feature FROM stored_weights) USING (feature)
    ANTI JOIN stored_weights USING (task, feature, category)
WHERE category IS NOT NULL
GROUP BY ALL
