-- Uses: audit_changes
SELECT DISTINCT
    r.audit_id, r.site, r.audit_event_type, r.audit_changed_at, c.audit_id IS NOT NULL AS readable,
    c.id AS event_id, c.action_id, c.event, c.start_time, c.finish_time, c.result, c.host,
        c.traceback
FROM audit_action_events r
LEFT JOIN audit_changes c ON c.log = 'audit_action_events' AND c.audit_id = r.audit_id
