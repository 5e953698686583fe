WITH outcomes AS (
    SELECT a.cell, a.id, instance_uuid, created_at, count(*) FILTER (result = 'Error') > 0 AS failed
    FROM cell_actions a
    JOIN cell_action_events e ON e.cell = a.cell AND e.action_id = a.id
    WHERE instance_uuid IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
), islands AS (
    SELECT
        *, lead(created_at) OVER history AS next_time,
        count(*) FILTER (NOT failed) OVER history AS island
    FROM outcomes
    WINDOW history AS (PARTITION BY cell, instance_uuid ORDER BY created_at, id)
)
SELECT
    cell, instance_uuid, first(id ORDER BY created_at, id) AS first_action_id,
    min(created_at) AS started_at, max(created_at) AS last_failed_at, count(*) AS failures,
    last(next_time ORDER BY created_at, id) AS recovered_at,
    date_diff('microsecond', started_at, recovered_at) / 1e6 AS recovery_sec
FROM islands
WHERE failed
GROUP BY cell, instance_uuid, island
HAVING count(*) >= 2
