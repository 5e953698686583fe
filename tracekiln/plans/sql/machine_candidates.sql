-- The candidate events of every variant of the machine trace. The first property is the rack.
-- Uses: audit_changes, node_proposals, compute_service_reports, baremetal_node_properties
WITH node_events AS (
    SELECT site, node_uuid, unnest(['CREATE', 'UPDATE']) AS event,
        unnest([created_at, updated_at]) AS event_time
    FROM baremetal_node_properties
    UNION
    SELECT site, uuid, if(maintenance, 'DISABLE', 'ENABLE'), changed_at
    FROM audit_changes WHERE log = 'nodes'
)
SELECT
    'published' AS variant, 'vm_east' AS site, host, event_time, event,
    arg_max(properties, version) AS properties
FROM node_proposals
GROUP BY host, event_time, event
UNION ALL
SELECT
    'all_changes', 'vm_east', host, event_time, event,
    arg_max(properties, if(event = 'CREATE', -version, version))
FROM node_proposals
WHERE event IN ('CREATE', 'UPDATE', 'DELETE')
GROUP BY host, event_time, event
UNION ALL
SELECT
    'all_changes', 'vm_east', s.host, service_time, if(disabled, 'DISABLE', 'ENABLE'),
    arg_max(properties, version)
FROM compute_service_reports s
JOIN node_proposals n
    ON n.host = s.host AND n.event = 'UPDATE' AND (n.event_time <= service_time OR version = 1)
GROUP BY s.host, service_time, disabled
UNION ALL
SELECT
    variant, site, node_uuid, event_time, event,
    CASE WHEN event IN ('CREATE', 'UPDATE') OR variant = 'full_switches'
        THEN [rack, node_type, platform_type, ram_size, smt_size, smp_size, disk_size]
        ELSE [
            CASE WHEN name = first_property THEN first_value END
            FOR name IN [
                'placement.rack', 'node_type', 'architecture.platform_type', 'main_memory.ram_size',
                'architecture.smt_size', 'architecture.smp_size', 'storage_devices.0.size'
            ]
        ] END
FROM (SELECT *, unnest(['published', 'full_switches']) AS variant FROM node_events)
JOIN baremetal_node_properties USING (site, node_uuid)
WHERE event_time IS NOT NULL
