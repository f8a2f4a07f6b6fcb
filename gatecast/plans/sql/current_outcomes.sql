-- The labels of each plan whose latest report is not a withdrawal.
WITH latest AS (
    SELECT *
    FROM outcome_reports
    WHERE plan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY reported_at DESC NULLS LAST, report_id DESC) = 1
)
SELECT plan_id, report_id, cancelled, departure_delay_index, arrival_delay_index
FROM latest
WHERE NOT withdrawn
