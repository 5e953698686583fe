-- The life-cycle rules applied one event after another. A kept event has no reason.
-- Uses: machine_candidates
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT
        *,
        dense_rank() OVER (ORDER BY variant, site, host) AS machine,
        row_number() OVER (PARTITION BY variant, site, host ORDER BY event_time, event) AS step
    FROM machine_candidates
), walk (machine, step, reason, created, enabled, kept_time, kept_event, kept_properties) AS (
    SELECT DISTINCT machine, 0::BIGINT, NULL::TEXT, false, false, NULL::TIMESTAMP, NULL::TEXT,
        NULL::TEXT[]
    FROM numbered
    UNION ALL
    SELECT
        n.machine, n.step,
        CASE
            WHEN kept_event IS NULL AND event <> 'CREATE' THEN 'before_create'
            WHEN event = 'CREATE' AND created THEN 'already_created'
            WHEN event = 'DELETE' AND NOT created THEN 'not_created'
            WHEN event = 'ENABLE' AND enabled THEN 'already_enabled'
            WHEN event = 'DISABLE' AND NOT enabled THEN 'not_enabled'
            WHEN event = 'UPDATE' AND properties IS NOT DISTINCT FROM kept_properties
                THEN 'no_change'
        END AS dropped,
        if(dropped IS NULL AND event IN ('CREATE', 'DELETE'), event = 'CREATE', created),
        if(dropped IS NULL AND event IN ('ENABLE', 'DISABLE'), event = 'ENABLE', enabled),
        if(dropped IS NULL, event_time, kept_time),
        if(dropped IS NULL, event, kept_event),
        if(dropped IS NULL, properties, kept_properties)
    FROM walk w
    JOIN numbered n ON n.machine = w.machine AND n.step = w.step + 1
)
SELECT * FROM numbered JOIN walk USING (machine, step)
