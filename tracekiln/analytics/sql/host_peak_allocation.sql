-- Uses: instance_lifetimes, hypervisor_timeline
WITH runs AS (
    SELECT * FROM instance_lifetimes WHERE site = 'vm_east' AND host <> '' AND vcpus > 0
), peaks AS (
    SELECT s.host, sum(r.vcpus)::BIGINT AS peak_vcpus, s.started_at AS peak_time,
        count(*) AS peak_instances
    FROM (SELECT DISTINCT host, started_at FROM runs) s
    JOIN runs r
        ON r.host = s.host AND r.started_at <= s.started_at
            AND s.started_at < coalesce(r.ended_at, 'infinity')
    GROUP BY s.host, s.started_at
    QUALIFY row_number() OVER (PARTITION BY s.host ORDER BY peak_vcpus DESC, peak_time) = 1
)
SELECT
    p.*, shown.vcpu_capability,
    CASE WHEN shown.vcpu_capability > 0 THEN peak_vcpus / shown.vcpu_capability END AS overcommit
FROM peaks p
ASOF LEFT JOIN hypervisor_timeline h ON h.host = p.host AND p.peak_time >= h.event_time
