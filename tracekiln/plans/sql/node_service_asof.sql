-- Uses: audit_changes, compute_service_reports
WITH nodes AS (
    SELECT DISTINCT *, coalesce(nullif(hypervisor_hostname, ''), host) AS name
    FROM audit_changes
    WHERE log = 'audit_compute_nodes' AND site = 'vm_east' AND name <> ''
)
SELECT
    audit_id, name AS host,
    coalesce(nullif(regexp_extract(name, '(\w\d\d)-\d\d', 1), ''), 'UNKNOWN') AS rack,
    coalesce(created_at, changed_at) AS created_at,
    changed_at AS updated_at,
    coalesce(deleted_at, CASE WHEN change = 'DELETE' THEN changed_at END) AS deleted_at,
    vcpus, memory_mb, local_gb, s.service_time, s.disabled
FROM nodes n
ASOF LEFT JOIN compute_service_reports s ON s.host = n.name AND n.changed_at >= s.service_time
