-- Uses: instance_lifetimes, machine_trace_baremetal
WITH runs AS (
    SELECT
        site, host, epoch_us(started_at) AS began,
        epoch_us(coalesce(ended_at, max(greatest(started_at, ended_at)) OVER (PARTITION BY site)))
            AS ended
    FROM instance_lifetimes
), reaches AS (
    SELECT *, max(ended) OVER (
        PARTITION BY site, host ORDER BY began ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered
    FROM runs
)
SELECT
    site, coalesce(node_type, 'UNKNOWN') AS node_type, count(DISTINCT host) AS nodes,
    count(DISTINCT host) FILTER (began IS NOT NULL) AS used_nodes, count(began) AS instances,
    coalesce(sum(ended - began), 0) / 3.6e9 AS instance_hours,
    sum(greatest(ended - greatest(began, covered), 0)) / 3.6e9 AS busy_hours
FROM machine_trace_baremetal
LEFT JOIN reaches USING (site, host)
WHERE event = 'CREATE'
GROUP BY 1, 2
