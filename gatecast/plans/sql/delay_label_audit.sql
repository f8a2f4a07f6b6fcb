-- The cut in minutes, and the polarity, that explain each delay label best.
WITH labelled AS (
    SELECT task, minutes, label, count(*) AS copies
    FROM (
        SELECT unnest(['departure_delay', 'arrival_delay']) AS task,
            unnest([departure_delay, arrival_delay]) AS minutes,
            unnest([departure_delay_index, arrival_delay_index]) AS label
        FROM flights
    )
    WHERE label IN (0, 1)
    GROUP BY ALL
), rules AS (
    SELECT DISTINCT task, minutes AS cut_minutes, unnest([0, 1]) AS late_label
    FROM labelled
    WHERE minutes IS NOT NULL
)
SELECT task,
    (sum(copies) FILTER (minutes IS NOT NULL))::BIGINT AS checked_rows,
    cut_minutes,
    late_label,
    coalesce(sum(copies) FILTER ((minutes >= cut_minutes) <> (label = late_label)), 0)::BIGINT
        AS disagreeing_rows,
    coalesce(sum(copies) FILTER (minutes IS NULL), 0)::BIGINT AS labelled_without_minutes
FROM rules JOIN labelled USING (task)
GROUP BY task, cut_minutes, late_label
QUALIFY row_number() OVER (PARTITION BY task ORDER BY disagreeing_rows, late_label DESC, cut_minutes) = 1
