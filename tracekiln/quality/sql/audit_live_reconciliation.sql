-- Uses: instance_states
SELECT
    coalesce(a.instance_uuid, l.uuid) AS instance_uuid,
    CASE WHEN l.uuid IS NULL THEN 'only_audit'
        WHEN a.instance_uuid IS NULL THEN 'only_live' ELSE 'differs' END AS status,
    CASE WHEN status = 'differs' THEN concat_ws(
        ',',
        CASE WHEN a.deleted_at IS DISTINCT FROM l.deleted_at THEN 'deleted_at' END,
        CASE WHEN a.host IS DISTINCT FROM l.host THEN 'host' END,
        CASE WHEN a.hostname IS DISTINCT FROM l.hostname THEN 'hostname' END,
        CASE WHEN a.memory_mb IS DISTINCT FROM l.memory_mb THEN 'memory_mb' END,
        CASE WHEN a.project_id IS DISTINCT FROM l.project_id THEN 'project_id' END,
        CASE WHEN a.root_gb IS DISTINCT FROM l.root_gb THEN 'root_gb' END,
        CASE WHEN a.user_id IS DISTINCT FROM l.user_id THEN 'user_id' END,
        CASE WHEN a.vcpus IS DISTINCT FROM l.vcpus THEN 'vcpus' END,
        CASE WHEN a.vm_state IS DISTINCT FROM l.vm_state THEN 'vm_state' END
    ) END AS fields
FROM (SELECT * FROM instance_states WHERE site = 'vm_east') a
FULL JOIN (SELECT * FROM cell_instances WHERE cell = 'nova') l ON l.uuid = a.instance_uuid
WHERE fields IS DISTINCT FROM ''
