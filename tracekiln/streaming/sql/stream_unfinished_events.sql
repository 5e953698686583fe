-- Uses: audit_changes
WITH steps AS (
    SELECT
        site, id AS event_id,
        first(event ORDER BY changed_at, audit_id) AS event,
        first(host ORDER BY changed_at, audit_id) AS host,
        min(changed_at) AS opened_at,
        min(changed_at) FILTER (finish_time IS NOT NULL) AS closed_at
    FROM audit_changes
    WHERE log = 'audit_action_events' AND change IN ('INSERT', 'UPDATE') AND id IS NOT NULL
    GROUP BY site, id
)
SELECT *, if(closed_at IS NULL, 'open', 'finished_late') AS status
FROM steps
WHERE coalesce(closed_at, (SELECT max(audit_changed_at) FROM audit_action_events))
    > opened_at + INTERVAL 1 HOUR
