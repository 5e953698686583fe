-- The events of the live tables with their instances, unmasked.
SELECT
    'cells' AS source, a.created_at AS requested_at, e.event, e.result, e.start_time, e.finish_time,
    i.uuid, i.hostname, i.user_id, i.project_id, i.host, i.memory_mb, i.root_gb, i.vcpus
FROM cell_action_events e
JOIN cell_actions a ON a.cell = e.cell AND a.id = e.action_id
JOIN cell_instances i ON i.cell = a.cell AND i.uuid = a.instance_uuid
WHERE i.user_id <> 'admin' AND i.project_id <> 'admin'
