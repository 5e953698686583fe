-- Uses: instance_runs
SELECT
    project_a, project_b, count(*) AS instance_pairs, count(DISTINCT host) AS hosts,
    sum(micros) / 3.6e9 AS overlap_hours
FROM (
    SELECT a.host, a.project_id AS project_a, b.project_id AS project_b, date_diff(
        'microsecond', greatest(a.launched_at, b.launched_at), least(a.ended_at, b.ended_at)
    ) AS micros
    FROM instance_runs a
    JOIN instance_runs b ON b.host = a.host AND a.project_id < b.project_id
    WHERE a.host <> '' AND a.project_id <> '' AND a.launched_at IS NOT NULL
        AND b.launched_at IS NOT NULL
)
WHERE micros > 0
GROUP BY project_a, project_b
