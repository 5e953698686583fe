-- Uses: site_instance_traces, site_machine_traces
WITH steps AS (
    SELECT *, date_trunc('month', finish_time)::DATE AS month_start FROM site_instance_traces
), workload AS (
    SELECT site, month_start, count(*) AS events, count(*) FILTER (result = 'Error') AS errors,
        count(DISTINCT nullif(instance_uuid, '')) AS instances,
        count(DISTINCT nullif(user_id, '')) AS users,
        count(DISTINCT nullif(project_id, '')) AS projects
    FROM steps GROUP BY ALL
), busiest AS (
    SELECT site, month_start, host AS busiest_host FROM steps WHERE host <> ''
    GROUP BY site, month_start, host
    QUALIFY row_number() OVER (PARTITION BY site, month_start ORDER BY count(*) DESC, host) = 1
), fleet AS (
    SELECT site, date_trunc('month', event_time)::DATE AS month_start,
        count(*) FILTER (event = 'CREATE') AS added, count(*) FILTER (event = 'DELETE') AS removed
    FROM site_machine_traces GROUP BY ALL
)
SELECT site, month_start, coalesce(events, 0) AS events, coalesce(errors, 0) AS errors,
    coalesce(instances, 0) AS instances, coalesce(users, 0) AS users,
    coalesce(projects, 0) AS projects, busiest_host, coalesce(added, 0) AS machines_added,
    coalesce(removed, 0) AS machines_removed,
    coalesce(sum(added - removed) OVER (PARTITION BY site ORDER BY month_start), 0)::BIGINT
        AS machines
FROM workload FULL JOIN fleet USING (site, month_start) LEFT JOIN busiest USING (site, month_start)
