-- Uses: machine_candidates
SELECT
    host, event_time, event, properties[1] AS rack,
    try_cast(properties[2] AS BIGINT) AS vcpu_capability,
    try_cast(properties[3] AS BIGINT) AS memory_capability_mb,
    try_cast(properties[4] AS BIGINT) AS disk_capability_gb
FROM machine_candidates
WHERE variant = 'published' AND site = 'vm_east'
