-- Uses: audit_changes
SELECT
    site, date_trunc('hour', finish_time) AS hour_start, event, count(DISTINCT audit_id) AS events,
    count(DISTINCT audit_id) FILTER (result = 'Error') AS errors,
    max(date_diff('microsecond', start_time, finish_time)) / 1e6 AS max_duration_sec
FROM audit_changes
WHERE log = 'audit_action_events' AND change = 'INSERT' AND event IS NOT NULL
    AND finish_time IS NOT NULL
GROUP BY site, hour_start, event
