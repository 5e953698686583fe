-- Uses: site_instance_traces, site_machine_traces
SELECT
    site, trace_type, coalesce(event, 'None') AS event, DATE '2024-07-01' AS run_date,
    count(*) AS row_count, count(DISTINCT nullif(host, '')) AS hosts,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM (
    SELECT site, 'machine' AS trace_type, event, host, event_time FROM site_machine_traces
    UNION ALL
    SELECT site, 'instance', event, host, finish_time FROM site_instance_traces
)
GROUP BY 1, 2, 3
