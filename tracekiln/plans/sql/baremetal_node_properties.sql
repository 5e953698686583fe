-- Uses: audit_changes
WITH matches AS (
    SELECT
        h.site, h.hypervisor_hostname AS node_uuid, h.created_at, c.changed_at,
        p.property_name AS name, c.capability_value AS value,
        row_number() OVER (ORDER BY h.audit_id, c.audit_id, p.audit_id) AS place
    FROM audit_changes h
    JOIN audit_changes c ON c.log = 'capabilities' AND c.site = h.site
        AND c.computehost_id = h.text_id
    JOIN audit_changes p ON p.log = 'properties' AND p.site = c.site AND p.text_id = c.property_id
    SEMI JOIN audit_changes n ON n.log = 'nodes' AND n.site = h.site
        AND n.uuid = h.hypervisor_hostname
    WHERE h.log = 'computehosts' AND h.site IN ('metal_north', 'metal_south')
        AND p.property_name IN (
            'node_type', 'placement.rack', 'architecture.platform_type', 'main_memory.ram_size',
            'architecture.smt_size', 'architecture.smp_size', 'storage_devices.0.size'
        )
)
SELECT
    site, node_uuid, first(created_at ORDER BY place) AS created_at, max(changed_at) AS updated_at,
    last(value ORDER BY place) FILTER (name = 'node_type') AS node_type,
    last(value ORDER BY place) FILTER (name = 'placement.rack') AS rack,
    last(value ORDER BY place) FILTER (name = 'architecture.platform_type') AS platform_type,
    last(value ORDER BY place) FILTER (name = 'main_memory.ram_size') AS ram_size,
    last(value ORDER BY place) FILTER (name = 'architecture.smt_size') AS smt_size,
    last(value ORDER BY place) FILTER (name = 'architecture.smp_size') AS smp_size,
    last(value ORDER BY place) FILTER (name = 'storage_devices.0.size') AS disk_size,
    first(name ORDER BY place) AS first_property,
    first(value ORDER BY place) AS first_value
FROM matches
GROUP BY site, node_uuid
