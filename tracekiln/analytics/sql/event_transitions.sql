-- Uses: instance_trace_vm
WITH pairs AS (
    SELECT
        instance_uuid, event AS from_event, lead(event) OVER history AS to_event,
        date_diff('microsecond', finish_time, lead(finish_time) OVER history) AS gap
    FROM (SELECT DISTINCT instance_uuid, finish_time, event FROM instance_trace_vm)
    WHERE event IS NOT NULL
    WINDOW history AS (PARTITION BY instance_uuid ORDER BY finish_time, event)
)
SELECT
    from_event, to_event, count(*) AS transitions, count(DISTINCT instance_uuid) AS instances,
    transitions / sum(transitions) OVER (PARTITION BY from_event) AS probability,
    avg(gap) / 1e6 AS mean_gap_sec
FROM pairs
WHERE to_event IS NOT NULL
GROUP BY from_event, to_event
