-- The events that each state of a compute node proposes.
-- Uses: node_service_asof
SELECT
    host, event_time, event,
    dense_rank() OVER (PARTITION BY host ORDER BY updated_at, audit_id) AS version,
    CASE WHEN event = 'DELETE' THEN [NULL, NULL, NULL, NULL]
        ELSE [rack, vcpus::TEXT, memory_mb::TEXT, local_gb::TEXT] END AS properties
FROM (
    SELECT
        *,
        unnest(['CREATE', 'UPDATE', 'DELETE', if(disabled, 'DISABLE', 'ENABLE')]) AS event,
        unnest([created_at, updated_at, deleted_at, service_time]) AS event_time
    FROM node_service_asof
)
WHERE event_time IS NOT NULL
