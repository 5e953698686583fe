-- Uses: site_machine_traces
WITH trace AS (
    SELECT *, hypervisor.* FROM site_machine_traces WHERE site = 'vm_east'
), days AS (
    SELECT unnest(generate_series(min(event_time)::DATE, max(event_time)::DATE,
        INTERVAL 1 DAY))::DATE AS day
    FROM trace
), states AS (
    SELECT *, created AND enabled AS usable
    FROM days JOIN trace ON event_time::DATE <= day
    QUALIFY step = max(step) OVER (PARTITION BY day, host)
)
SELECT
    day AS report_date,
    count(*) FILTER (created) AS installed_hosts,
    count(*) FILTER (usable) AS usable_hosts,
    coalesce(sum(vcpu_capability) FILTER (created), 0)::BIGINT AS installed_vcpus,
    coalesce(sum(vcpu_capability) FILTER (usable), 0)::BIGINT AS usable_vcpus,
    coalesce(sum(memory_capability_mb) FILTER (usable), 0)::BIGINT AS usable_memory_mb
FROM states
GROUP BY day
