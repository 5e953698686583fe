-- Uses: instance_runs
WITH runs AS (
    SELECT * FROM instance_runs WHERE ended_at > launched_at
), instants AS (
    SELECT launched_at AS instant FROM runs
    UNION
    SELECT unnest(range(min(launched_at)::DATE::TIMESTAMP, max(ended_at), INTERVAL 1 DAY)) FROM runs
), levels AS (
    SELECT instant, count(uuid) AS instances, coalesce(sum(vcpus), 0)::BIGINT AS vcpus
    FROM instants
    LEFT JOIN runs ON launched_at <= instant AND instant < ended_at
    GROUP BY instant
)
SELECT
    instant::DATE AS report_date, max(instances) AS peak_instances, max(vcpus) AS peak_vcpus,
    first(instant ORDER BY vcpus DESC, instant) AS peak_time
FROM levels
GROUP BY report_date
