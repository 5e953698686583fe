WITH launches AS (
    SELECT
        project_id, date_diff('microsecond', lag(created_at) OVER history, created_at) / 1e6 AS gap,
        count(*) OVER (
            history RANGE BETWEEN CURRENT ROW AND INTERVAL 59999999 MICROSECONDS FOLLOWING
        ) AS burst
    FROM cell_instances
    WHERE project_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW history AS (PARTITION BY project_id ORDER BY created_at)
)
SELECT
    project_id, count(*) AS launches, avg(gap) AS mean_gap_sec, median(gap) AS median_gap_sec,
    stddev_pop(gap) / nullif(avg(gap), 0) AS gap_variation, max(burst) AS largest_burst
FROM launches
GROUP BY project_id
HAVING count(*) >= 2
