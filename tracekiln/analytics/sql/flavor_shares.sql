-- The flavor report of each source of the virtual-machine trace.
-- Uses: instance_traces, standard_flavors
WITH firsts AS (
    SELECT source, first(flavor ORDER BY start_time NULLS FIRST, finish_time, flavor) AS flavor
    FROM (SELECT source, trace.* FROM instance_traces WHERE coalesce(site, 'vm_east') = 'vm_east')
    JOIN standard_flavors USING (vcpus, memory_mb, root_gb)
    GROUP BY source, instance_uuid
)
SELECT
    source, flavor, count(*) AS instances,
    round_even(10000 * instances / sum(instances) OVER report, 0) / 100 AS share_percent,
    row_number() OVER (report ORDER BY instances DESC, flavor)::INT AS flavor_rank
FROM firsts
GROUP BY source, flavor
WINDOW report AS (PARTITION BY source)
