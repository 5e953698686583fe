-- The state of each hypervisor once all its events of an instant have taken effect.
-- Uses: site_machine_traces
SELECT
    host, event_time,
    CASE WHEN NOT created THEN 'deleted' WHEN enabled THEN 'enabled' ELSE 'disabled' END AS state,
    arg_max(hypervisor, step) FILTER (event <> 'DELETE')
        OVER (PARTITION BY host ORDER BY step) AS shown
FROM site_machine_traces
WHERE site = 'vm_east'
QUALIFY step = max(step) OVER (PARTITION BY host, event_time)
