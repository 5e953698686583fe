-- Uses: audit_changes
WITH children AS (
    SELECT 'action' AS kind, audit_id, site, instance_uuid AS parent_key
    FROM audit_changes WHERE log = 'audit_actions' AND change = 'INSERT'
    UNION
    SELECT 'event', audit_id, site, action_id::TEXT
    FROM audit_changes WHERE log = 'audit_action_events' AND change = 'INSERT'
), parents AS (
    SELECT 'action' AS kind, site, uuid AS parent_key, change
    FROM audit_changes WHERE log = 'audit_instances'
    UNION
    SELECT 'event', site, id::TEXT, change FROM audit_changes WHERE log = 'audit_actions'
)
SELECT
    kind, audit_id, site, parent_key,
    CASE WHEN parent_key IS NULL THEN 'no_reference'
        WHEN count(change) > 0 THEN 'no_insert' ELSE 'unknown_parent' END AS reason
FROM children
LEFT JOIN parents USING (kind, site, parent_key)
GROUP BY kind, audit_id, site, parent_key
HAVING count(*) FILTER (change = 'INSERT') = 0
