-- Uses: audit_changes
SELECT
    site, uuid AS instance_uuid, arg_min(hostname, audit_id) AS instance_name,
    arg_min(COLUMNS([
        'user_id', 'project_id', 'host', 'node', 'vcpus', 'memory_mb', 'root_gb', 'created_at',
        'deleted_at'
    ]), audit_id),
    count(DISTINCT audit_id) AS versions
FROM audit_changes
WHERE log = 'audit_instances' AND uuid IS NOT NULL
GROUP BY site, uuid
