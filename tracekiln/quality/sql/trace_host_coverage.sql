-- Uses: site_instance_traces, site_machine_traces
SELECT
    site, host, count(instance_uuid) AS instance_events, count(DISTINCT instance_uuid) AS instances,
    count(*) - instance_events AS machine_events,
    CASE WHEN machine_events = 0 THEN 'instance_only'
        WHEN instance_events = 0 THEN 'machine_only' ELSE 'both' END AS status
FROM (
    SELECT site, host, instance_uuid FROM site_instance_traces
    UNION ALL
    SELECT site, host, NULL FROM site_machine_traces
)
WHERE host <> ''
GROUP BY site, host
