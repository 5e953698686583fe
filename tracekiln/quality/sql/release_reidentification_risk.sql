-- Uses: instance_trace_vm
WITH launches AS (
    SELECT user_id, (min(finish_time)::DATE, vcpus, memory_mb, root_gb) AS fingerprint
    FROM instance_trace_vm
    WHERE user_id <> ''
    GROUP BY user_id, instance_uuid, vcpus, memory_mb, root_gb
)
SELECT
    user_id, count(*) AS instances, count(DISTINCT fingerprint) AS fingerprints,
    count(*) FILTER (crowd = 1) AS exposed_instances, min(crowd) AS smallest_crowd
FROM (SELECT *, count(DISTINCT user_id) OVER (PARTITION BY fingerprint) AS crowd FROM launches)
GROUP BY user_id
