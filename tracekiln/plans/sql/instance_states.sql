-- The latest state of every instance that was not purged.
-- Uses: audit_changes
SELECT
    site, uuid AS instance_uuid, audit_id, changed_at, hostname, user_id, project_id, host,
    vcpus, memory_mb, root_gb, vm_state, deleted_at
FROM audit_changes
WHERE log = 'audit_instances' AND uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site, uuid ORDER BY changed_at DESC, audit_id DESC) = 1
    AND change <> 'DELETE'
