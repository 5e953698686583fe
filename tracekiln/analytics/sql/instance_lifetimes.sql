-- Uses: site_instance_traces
WITH steps AS (
    SELECT
        *, count(*) OVER instance AS events,
        count(*) FILTER (result = 'Error') OVER instance AS errors
    FROM (SELECT DISTINCT * FROM site_instance_traces)
    WINDOW instance AS (PARTITION BY site, instance_uuid)
), builds AS (
    SELECT * FROM steps WHERE event = 'build_instance' AND result = 'Success'
    QUALIFY row_number() OVER (PARTITION BY site, instance_uuid ORDER BY finish_time, host) = 1
)
SELECT
    b.site, b.instance_uuid, b.user_id, b.project_id, b.host, b.vcpus, b.memory_mb,
    b.finish_time AS started_at, min(t.finish_time) AS ended_at,
    min(date_diff('microsecond', b.finish_time, t.finish_time)) / 1e6 AS lifetime_sec,
    b.events, b.errors
FROM builds b
LEFT JOIN steps t
    ON t.site = b.site AND t.instance_uuid = b.instance_uuid AND t.finish_time >= b.finish_time
    AND t.event = 'terminate_instance' AND t.result = 'Success'
GROUP BY ALL
