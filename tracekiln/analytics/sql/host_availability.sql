-- Uses: site_machine_traces
WITH spans AS (
    SELECT
        *, bool_or(enabled) OVER history AS watched,
        date_diff('microsecond', event_time, coalesce(
            lead(event_time) OVER history, max(event_time) OVER (PARTITION BY site)
        )) AS micros
    FROM site_machine_traces
    WINDOW history AS (PARTITION BY site, host ORDER BY step)
)
SELECT
    site, host,
    coalesce(sum(micros) FILTER (created AND enabled), 0) / 1e6 AS up_sec,
    coalesce(sum(micros) FILTER (created AND NOT enabled), 0) / 1e6 AS down_sec,
    up_sec / nullif(up_sec + down_sec, 0) AS availability,
    count(*) FILTER (created AND event = 'DISABLE') AS outages,
    down_sec / nullif(outages, 0) AS mean_down_sec
FROM spans
WHERE watched
GROUP BY site, host
