-- Uses: workload_replay_schedule, instance_lifetimes, site_instance_traces, site_machine_traces
WITH watched AS (
    SELECT * FROM (SELECT site, min(started_at) AS since FROM instance_lifetimes GROUP BY site)
    JOIN (SELECT site, max(finish_time) AS until FROM site_instance_traces GROUP BY site)
        USING (site)
), runs AS MATERIALIZED (
    SELECT site, host, valid_from, coalesce(valid_to, TIMESTAMP '9999-01-01') AS valid_to,
        if(site = 'vm_east', greatest(coalesce(vcpus, 0), 0), 1) AS size
    FROM workload_replay_schedule WHERE state = 'running'
), states AS MATERIALIZED (
    SELECT site, host, event_time, created AND enabled AND host <> '' AS usable,
        if(site = 'vm_east', greatest(coalesce(hypervisor.vcpu_capability, 0), 0), 1) AS size
    FROM site_machine_traces
    QUALIFY step = max(step) OVER (PARTITION BY site, host, event_time)
), happenings AS (
    SELECT site, host, unnest([valid_from, valid_to]) AS time FROM runs
    UNION SELECT site, host, event_time FROM states
    UNION SELECT site, '', since FROM watched
), borders AS (
    SELECT * FROM happenings
    UNION
    SELECT site, host, unnest(
        [since, until] || generate_series(date_trunc('day', since), until, INTERVAL 1 DAY))
    FROM (SELECT DISTINCT site, host FROM happenings) JOIN watched USING (site)
), pieces AS (
    SELECT site, host, time,
        date_diff('microsecond', time, lead(time) OVER (PARTITION BY site, host ORDER BY time))
            AS micros
    FROM borders JOIN watched USING (site)
    WHERE time BETWEEN since AND until
    QUALIFY micros > 0
), loaded AS (
    SELECT p.site, p.host, time, micros, count(size) AS periods, coalesce(sum(size), 0) AS load
    FROM pieces p LEFT JOIN runs r
        ON r.site = p.site AND r.host = p.host AND valid_from <= time AND time < valid_to
    GROUP BY ALL
), judged AS (
    SELECT l.*, usable, if(usable, size, 0) AS capacity
    FROM loaded l ASOF LEFT JOIN states s
        ON s.site = l.site AND s.host = l.host AND time >= event_time
)
SELECT site, time::DATE AS report_date,
    sum(capacity * micros) / 3.6e9 AS capacity_hours,
    sum(least(load, capacity) * micros) / 3.6e9 AS used_hours,
    sum(greatest(load - capacity, 0) * micros) / 3.6e9 AS excess_hours,
    sum(if(usable AND periods = 0, micros, 0)) / 3.6e9 AS idle_host_hours,
    used_hours / nullif(capacity_hours, 0) AS utilization
FROM judged
GROUP BY site, report_date
