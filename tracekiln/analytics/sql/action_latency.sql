SELECT
    a.cell, a.id AS action_id, a.instance_uuid, a.action, count(e.id) AS events,
    CASE WHEN events = 0 THEN 'no_events' WHEN bool_or(result = 'Error') THEN 'error'
        WHEN count(finish_time) < events THEN 'unfinished' ELSE 'ok' END AS outcome,
    date_diff('microsecond', a.created_at, min(start_time)) / 1e6 AS wait_sec,
    date_diff('microsecond', min(start_time), max(finish_time)) / 1e6 AS run_sec,
    first(event ORDER BY finish_time - start_time DESC, e.id)
        FILTER (finish_time - start_time IS NOT NULL) AS slowest_event
FROM cell_actions a
LEFT JOIN cell_action_events e ON e.cell = a.cell AND e.action_id = a.id
GROUP BY a.cell, a.id, a.instance_uuid, a.action, a.created_at
