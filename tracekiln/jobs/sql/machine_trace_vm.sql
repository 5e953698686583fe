-- Uses: site_machine_traces
SELECT host, event_time, event, event_time_sec, hypervisor.*
FROM site_machine_traces
WHERE site = 'vm_east'
