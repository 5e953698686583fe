-- Uses: audit_changes
SELECT DISTINCT
    a.audit_id AS action_audit_id, e.audit_id AS event_audit_id, a.site, a.instance_uuid,
    a.created_at AS requested_at, e.result,
    date_diff('microsecond', a.created_at, e.finish_time) / 1e6 AS latency_sec
FROM audit_changes a
JOIN audit_changes e ON e.site = a.site AND e.action_id = a.id
WHERE a.log = 'audit_actions' AND a.change = 'INSERT' AND a.action = 'create'
    AND e.log = 'audit_action_events' AND e.change = 'INSERT' AND e.event = 'build_instance'
    AND e.finish_time BETWEEN a.created_at AND a.created_at + INTERVAL 24 HOUR
