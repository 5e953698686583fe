-- Uses: instance_lifetimes, site_instance_traces
WITH steps AS (
    SELECT site, instance_uuid, started_at AS time, '' AS event, host FROM instance_lifetimes
    UNION
    SELECT site, instance_uuid, t.finish_time, t.event, t.host
    FROM site_instance_traces t JOIN instance_lifetimes l USING (site, instance_uuid)
    WHERE t.result = 'Success' AND t.finish_time > l.started_at
        AND t.event IN ('power_off', 'power_on', 'finish_migration', 'finish_resize')
), replayed AS (
    SELECT site, instance_uuid, time,
        last_value(CASE WHEN event = 'power_off' THEN 'stopped'
            WHEN event IN ('', 'power_on') THEN 'running' END IGNORE NULLS) OVER so_far AS state,
        last_value(CASE WHEN event = '' OR event LIKE 'finish%' AND host <> '' THEN host END
            IGNORE NULLS) OVER so_far AS place
    FROM steps
    WINDOW so_far AS (PARTITION BY site, instance_uuid ORDER BY time, event, host)
    QUALIFY lead(time) OVER so_far IS DISTINCT FROM time
), changes AS (
    SELECT r.*, l.ended_at, l.project_id, l.vcpus, l.memory_mb
    FROM replayed r JOIN instance_lifetimes l USING (site, instance_uuid)
    WHERE l.ended_at IS NULL OR time < l.ended_at
    QUALIFY lag([state, place]) OVER (PARTITION BY site, instance_uuid ORDER BY time)
        IS DISTINCT FROM [state, place]
)
SELECT site, instance_uuid, time AS valid_from,
    coalesce(lead(time) OVER (PARTITION BY site, instance_uuid ORDER BY time), ended_at) AS valid_to,
    state, place AS host, project_id, vcpus, memory_mb
FROM changes
