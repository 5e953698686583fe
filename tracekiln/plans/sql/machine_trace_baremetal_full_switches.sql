-- Uses: machine_traces
SELECT site, host, event_time, event, event_time_sec, node.*
FROM machine_traces
WHERE variant = 'full_switches'
