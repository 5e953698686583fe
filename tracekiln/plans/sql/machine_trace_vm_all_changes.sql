-- Uses: machine_traces
SELECT host, event_time, event, event_time_sec, hypervisor.*
FROM machine_traces
WHERE variant = 'all_changes'
