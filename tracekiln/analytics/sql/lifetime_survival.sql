-- Uses: instance_runs
WITH ages AS (
    SELECT vcpus, deleted_at,
        date_diff('microsecond', launched_at, ended_at) // 3600000000 AS age_hours
    FROM instance_runs
    WHERE ended_at >= launched_at
), steps AS (
    SELECT e.vcpus, e.age_hours, count(*) AS at_risk, e.ended
    FROM (SELECT vcpus, age_hours, count(deleted_at) AS ended FROM ages GROUP BY ALL) e
    JOIN ages a ON a.vcpus = e.vcpus AND a.age_hours >= e.age_hours
    WHERE e.ended > 0
    GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY vcpus ORDER BY age_hours) AS survival
FROM steps
