-- Uses: instance_trace_vm, standard_flavors
SELECT instance_uuid, flavor, min(start_time) AS first_start, count(*) AS events
FROM instance_trace_vm
LEFT JOIN standard_flavors USING (vcpus, memory_mb, root_gb)
GROUP BY instance_uuid, flavor
