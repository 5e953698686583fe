-- Uses: machine_candidates
SELECT
    site, host, event_time, event, properties[2] AS node_type, properties[1] AS rack,
    properties[3] AS platform_type, properties[4] AS ram_size, properties[5] AS smt_size,
    properties[6] AS smp_size, properties[7] AS disk_size
FROM machine_candidates
WHERE variant = 'published' AND site <> 'vm_east'
