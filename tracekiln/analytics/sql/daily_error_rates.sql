-- Uses: site_instance_traces
WITH days AS (
    SELECT
        site, event, finish_time::DATE AS report_date, count(*) AS events,
        count(*) FILTER (result = 'Error') AS errors
    FROM site_instance_traces
    GROUP BY ALL
)
SELECT
    d.*, d.errors / d.events AS error_rate, sum(w.events)::BIGINT AS week_events,
    sum(w.errors) / sum(w.events) AS week_error_rate
FROM days d
JOIN days w ON w.site = d.site AND w.event = d.event
    AND d.report_date - w.report_date BETWEEN 0 AND 6
GROUP BY ALL
