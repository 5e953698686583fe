-- The rows of all audit logs. `payload` is null unless the data is one complete JSON object.
SELECT
    *, CASE WHEN json_valid(data) AND regexp_matches(data, '^\s*\{') THEN data::JSON END AS payload
FROM (
    SELECT 'audit_instances' AS log_name, * FROM audit_instances
    UNION ALL BY NAME SELECT 'audit_actions' AS log_name, * FROM audit_actions
    UNION ALL BY NAME SELECT 'audit_action_events' AS log_name, * FROM audit_action_events
    UNION ALL BY NAME SELECT 'audit_compute_nodes' AS log_name, * FROM audit_compute_nodes
    UNION ALL BY NAME SELECT 'audit_services' AS log_name, * FROM audit_services
    UNION ALL BY NAME SELECT 'audit_baremetal' AS log_name, * FROM audit_baremetal
)
