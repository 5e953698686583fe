WITH steps AS (
    SELECT
        e.cell, instance_uuid, e.id, action, finish_time, host, lag(host) OVER history AS from_host,
        min(finish_time) OVER history AS first_seen
    FROM cell_action_events e
    JOIN cell_actions a ON a.cell = e.cell AND a.id = e.action_id
    WHERE finish_time IS NOT NULL AND result = 'Success' AND host <> ''
        AND instance_uuid IS NOT NULL
    WINDOW history AS (PARTITION BY e.cell, instance_uuid ORDER BY finish_time, e.id)
)
SELECT
    cell, instance_uuid, row_number() OVER moves AS move_no, id AS event_id, action,
    finish_time AS moved_at, from_host, host AS to_host,
    date_diff('microsecond', lag(finish_time, 1, first_seen) OVER moves, finish_time) / 1e6
        AS stay_sec
FROM steps
WHERE from_host <> host
WINDOW moves AS (PARTITION BY cell, instance_uuid ORDER BY finish_time, id)
