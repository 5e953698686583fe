-- Uses: node_service_asof
WITH instants AS (
    SELECT *, deleted_at IS NOT NULL AS removed
    FROM node_service_asof
    QUALIFY audit_id = max(audit_id) OVER (PARTITION BY host, updated_at)
), islands AS (
    SELECT
        *, lead(updated_at) OVER history AS next_time,
        row_number() OVER history - row_number() OVER (
            PARTITION BY host, removed, vcpus, memory_mb, local_gb ORDER BY updated_at
        ) AS island
    FROM instants
    WINDOW history AS (PARTITION BY host ORDER BY updated_at)
)
SELECT
    host, min(updated_at) AS valid_from, last(next_time ORDER BY updated_at) AS valid_to,
    vcpus, memory_mb, local_gb, count(*) AS reports
FROM islands
WHERE NOT removed
GROUP BY host, vcpus, memory_mb, local_gb, island
