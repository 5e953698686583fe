WITH steps AS (
    SELECT e.cell, e.id, e.start_time, e.finish_time, a.instance_uuid, a.created_at, i.deleted_at
    FROM cell_action_events e
    JOIN cell_actions a ON a.cell = e.cell AND a.id = e.action_id
    JOIN cell_instances i ON i.cell = a.cell AND i.uuid = a.instance_uuid
), rules AS (
    SELECT
        cell, id, instance_uuid,
        start_time IS NULL AS no_start,
        finish_time IS NULL AS unfinished,
        finish_time < start_time AS negative_duration,
        start_time < created_at AS before_action,
        start_time > deleted_at AS after_delete,
        EXISTS (
            SELECT 1 FROM steps other
            WHERE other.cell = s.cell AND other.instance_uuid = s.instance_uuid
                AND other.start_time < s.start_time AND other.finish_time > s.start_time
        ) AS overlap
    FROM steps s
)
SELECT cell, id AS event_id, rule_name, instance_uuid
FROM (UNPIVOT rules ON COLUMNS(* EXCLUDE (cell, id, instance_uuid))
    INTO NAME rule_name VALUE broken)
WHERE broken
