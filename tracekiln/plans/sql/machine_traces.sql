-- Every variant of the machine trace, masked, with the state that each event leaves.
-- Uses: judged_candidates
SELECT
    variant, site, if(host = '', '', left(sha256($salt || host), 32)) AS host, event_time, event,
    CASE WHEN event_time < '2015-09-17' THEN -1
        ELSE date_diff('microsecond', TIMESTAMP '2015-09-17', event_time) / 1e6
            END AS event_time_sec,
    CASE WHEN properties[1] IS NOT NULL
        THEN dense_rank() OVER (PARTITION BY variant, site ORDER BY properties[1] NULLS LAST) - 1
    END AS rack_number,
    struct_pack(
        rack := rack_number, vcpu_capability := try_cast(properties[2] AS BIGINT),
        memory_capability_mb := try_cast(properties[3] AS BIGINT),
        disk_capability_gb := try_cast(properties[4] AS BIGINT)
    ) AS hypervisor,
    struct_pack(
        node_type := properties[2], rack := if(properties[1] = '', '', rack_number::TEXT),
        platform_type := properties[3], ram_size := properties[4], smt_size := properties[5],
        smp_size := properties[6], disk_size := properties[7]
    ) AS node,
    step, created, enabled
FROM judged_candidates
WHERE reason IS NULL
