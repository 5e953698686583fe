-- Uses: site_machine_traces, site_instance_traces, workload_replay_schedule
WITH outages AS (
    SELECT d.site, d.host, d.event_time AS started_at, min(e.event_time) AS ended_at
    FROM site_machine_traces d LEFT JOIN site_machine_traces e
        ON e.site = d.site AND e.host = d.host AND e.event IN ('ENABLE', 'DELETE')
        AND (e.event_time > d.event_time OR e.event_time = d.event_time AND e.event > d.event)
    WHERE d.event = 'DISABLE'
    GROUP BY ALL
), failures AS (
    SELECT site, host, started_at, count(*) AS errors
    FROM outages JOIN site_instance_traces USING (site, host)
    WHERE result = 'Error' AND finish_time >= started_at
        AND (ended_at IS NULL OR finish_time < ended_at)
    GROUP BY ALL
), horizons AS (
    SELECT site, max(finish_time) AS horizon FROM site_instance_traces GROUP BY site
), shared AS (
    SELECT site, host, started_at, instance_uuid, project_id,
        epoch_us(least(valid_to, ended_at, horizon)) - epoch_us(greatest(valid_from, started_at))
            AS micros
    FROM outages JOIN workload_replay_schedule USING (site, host) JOIN horizons USING (site)
    WHERE state = 'running'
), hits AS (
    SELECT site, host, started_at, count(DISTINCT nullif(instance_uuid, '')) AS instances,
        count(DISTINCT nullif(project_id, '')) AS projects, sum(micros) / 3600e6 AS hours
    FROM shared WHERE micros > 0 GROUP BY ALL
)
SELECT site, host, started_at, ended_at, coalesce(errors, 0) AS errors,
    coalesce(instances, 0) AS instances, coalesce(projects, 0) AS projects,
    coalesce(hours, 0) AS instance_hours
FROM outages LEFT JOIN failures USING (site, host, started_at)
    LEFT JOIN hits USING (site, host, started_at)
