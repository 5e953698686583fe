-- The masked instance trace of every source. `trace` holds the published columns.
-- Uses: matched_events, live_events, api_events, versioned_events
WITH events AS (
    SELECT * FROM matched_events
    UNION ALL BY NAME SELECT * FROM live_events
    UNION ALL BY NAME SELECT * FROM api_events
    UNION ALL BY NAME SELECT * FROM versioned_events
), masked AS (
    SELECT
        * EXCLUDE (uuid, hostname, user_id, project_id, host),
        coalesce(left(sha256(
            $salt || nullif(COLUMNS(['uuid', 'hostname', 'user_id', 'project_id', 'host']), '')
        ), 32), '')
    FROM events
    WHERE finish_time IS NOT NULL
)
SELECT source, site, audit_id, event_id, struct_pack(
    instance_uuid := uuid, event, start_time,
    start_sec := date_diff('microsecond', TIMESTAMP '2015-09-17', start_time) / 1e6,
    finish_time,
    finish_sec := date_diff('microsecond', TIMESTAMP '2015-09-17', finish_time) / 1e6,
    event_duration := date_diff('microsecond', start_time, finish_time) / 1e6,
    result, instance_name := hostname, user_id, project_id, host, memory_mb, root_gb, vcpus
) AS trace
FROM masked
