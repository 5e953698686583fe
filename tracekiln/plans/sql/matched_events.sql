-- The inserted events that reach an instance, unmasked: once through all actions (source 'audit')
-- and once through those of February to April 2024 ('period').
-- Uses: audit_changes, first_instances
WITH actions AS (
    SELECT *
    FROM (SELECT *, unnest(['audit', 'period']) AS source FROM audit_changes)
    WHERE log = 'audit_actions' AND change = 'INSERT'
        AND (source = 'audit' OR created_at BETWEEN '2024-02-01' AND '2024-04-30 23:59:59')
    QUALIFY row_number() OVER (PARTITION BY source, site, id ORDER BY audit_id) = 1
)
SELECT
    a.source, e.site, e.audit_id, e.event, e.result, e.start_time, e.finish_time,
    i.uuid, i.hostname, i.user_id, i.project_id, i.memory_mb, i.root_gb, i.vcpus,
    coalesce(
        CASE WHEN e.site <> 'vm_east' THEN nullif(i.node, '') END, nullif(e.host, ''),
            nullif(i.host, '')
    ) AS host
FROM audit_changes e
JOIN actions a ON a.site = e.site AND a.id = e.action_id
JOIN first_instances i ON i.site = a.site AND i.uuid = a.instance_uuid
WHERE e.log = 'audit_action_events' AND e.change = 'INSERT'
