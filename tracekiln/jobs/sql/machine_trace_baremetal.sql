-- Uses: site_machine_traces
SELECT site, host, event_time, event, event_time_sec, node.*
FROM site_machine_traces
WHERE site <> 'vm_east'
