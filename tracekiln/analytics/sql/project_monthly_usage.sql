-- Uses: instance_runs
WITH months AS (
    SELECT *, unnest(range(date_trunc('month', launched_at), ended_at, INTERVAL 1 MONTH)) AS month
    FROM instance_runs
    WHERE project_id IS NOT NULL AND ended_at > launched_at
), shares AS (
    SELECT *, date_diff(
        'microsecond', greatest(launched_at, month), least(ended_at, month + INTERVAL 1 MONTH)
    )::HUGEINT AS micros
    FROM months
)
SELECT
    project_id, month::DATE AS month_start, count(*) AS instances,
    sum(micros) / 3.6e9 AS instance_hours,
    sum(micros * coalesce(vcpus, 0)) / 3.6e9 AS vcpu_hours,
    sum(micros * coalesce(memory_mb, 0)) / 3.6e9 / 1024 AS memory_gb_hours,
    rank() OVER (PARTITION BY month ORDER BY sum(micros * coalesce(vcpus, 0)) DESC) AS usage_rank
FROM shares
GROUP BY project_id, month
