-- The last version of each event with its instance as it was at the finish, unmasked.
-- Uses: audit_changes
WITH versions AS (
    SELECT * FROM audit_changes WHERE site = 'vm_east' AND change IN ('INSERT', 'UPDATE')
), latest AS (
    SELECT * FROM versions WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log, id ORDER BY changed_at DESC, audit_id DESC) = 1
), instances AS (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY changed_at, audit_id) AS version
    FROM versions WHERE log = 'audit_instances'
)
SELECT
    'versions' AS source, e.id AS event_id, e.event, e.result, e.start_time, e.finish_time,
    i.uuid, i.hostname, i.user_id, i.project_id, i.memory_mb, i.root_gb, i.vcpus,
    coalesce(nullif(e.host, ''), i.host) AS host
FROM latest e
JOIN latest a ON a.log = 'audit_actions' AND a.id = e.action_id
JOIN instances i ON i.uuid = a.instance_uuid AND (i.changed_at <= e.finish_time OR i.version = 1)
WHERE e.log = 'audit_action_events'
QUALIFY i.version = max(i.version) OVER (PARTITION BY e.id)
    AND i.user_id IS DISTINCT FROM 'admin' AND i.project_id IS DISTINCT FROM 'admin'
