-- The readable rows of all audit logs with every known payload field, typed.
-- Uses: audit_rows
SELECT
    coalesce(source_table, log_name) AS log, audit_id, site,
    audit_event_type AS change, audit_changed_at AS changed_at,
    unnest(from_json(payload, '{
        "uuid": "TEXT", "hostname": "TEXT", "user_id": "TEXT", "project_id": "TEXT",
        "host": "TEXT", "node": "TEXT", "vm_state": "TEXT", "instance_uuid": "TEXT",
        "action": "TEXT", "event": "TEXT", "result": "TEXT", "traceback": "TEXT",
        "hypervisor_hostname": "TEXT", "binary": "TEXT", "computehost_id": "TEXT",
        "property_id": "TEXT", "capability_value": "TEXT", "property_name": "TEXT"
    }')),
    payload ->> 'id' AS text_id,
    try_cast(trim(regexp_extract(
        COLUMNS(['id', 'action_id', 'vcpus', 'memory_mb', 'root_gb', 'local_gb'])::TEXT,
        '^(-?[0-9]+|"[0-9]+")$'
    ), '"') AS BIGINT),
    try_cast(regexp_extract(
        COLUMNS(['created_at', 'deleted_at', 'start_time', 'finish_time'])::TEXT,
        '^"(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?"$', 1
    ) AS TIMESTAMP),
    list_contains(['1', '1.0', 'true'], coalesce(COLUMNS(['disabled', 'maintenance'])::TEXT, ''))
FROM (
    SELECT *, unnest(from_json(payload, '{
        "id": "JSON", "action_id": "JSON", "vcpus": "JSON", "memory_mb": "JSON", "root_gb": "JSON",
        "local_gb": "JSON", "created_at": "JSON", "deleted_at": "JSON", "start_time": "JSON",
        "finish_time": "JSON", "disabled": "JSON", "maintenance": "JSON"
    }'))
    FROM audit_rows
    WHERE payload IS NOT NULL
)
