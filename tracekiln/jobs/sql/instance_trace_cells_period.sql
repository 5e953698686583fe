-- Uses: live_events
SELECT
    coalesce(sha1(nullif(uuid, '')), '') AS instance_uuid, event, start_time,
    date_diff('microsecond', TIMESTAMP '2015-09-17', start_time) / 1e6 AS start_sec,
    finish_time,
    date_diff('microsecond', TIMESTAMP '2015-09-17', finish_time) / 1e6 AS finish_sec,
    date_diff('microsecond', start_time, finish_time) / 1e6 AS event_duration,
    result,
    coalesce(sha1(nullif(hostname, '')), '') AS instance_name,
    coalesce(sha1(nullif(COLUMNS(['user_id', 'project_id', 'host']), '')), ''),
    memory_mb, root_gb, vcpus
FROM live_events
WHERE finish_time IS NOT NULL AND requested_at BETWEEN '2024-02-01' AND '2024-04-30 23:59:59'
