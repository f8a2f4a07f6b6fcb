-- Each plan with the labels of its latest report.
WITH latest AS (
    SELECT *, count(DISTINCT report_id) OVER (PARTITION BY plan_id) AS report_count
    FROM outcome_reports
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY reported_at DESC NULLS LAST, report_id DESC) = 1
)
SELECT plan_id,
    CASE WHEN report_id IS NULL THEN 'unreported' WHEN withdrawn THEN 'withdrawn' ELSE 'reported' END AS status,
    coalesce(report_count, 0) AS reports,
    report_id,
    if(withdrawn, NULL, cancelled) AS cancelled,
    if(withdrawn, NULL, departure_delay_index) AS departure_delay_index,
    if(withdrawn, NULL, arrival_delay_index) AS arrival_delay_index
FROM flight_plans LEFT JOIN latest USING (plan_id)
