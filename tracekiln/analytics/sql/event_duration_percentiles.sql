-- Uses: site_instance_traces
SELECT
    site, event, result, len(sorted) AS events, list_avg(sorted) AS mean_sec,
    sorted[(50 * events + 99) // 100] AS p50_sec,
    sorted[(90 * events + 99) // 100] AS p90_sec,
    sorted[(99 * events + 99) // 100] AS p99_sec,
    sorted[events] AS max_sec
FROM (
    SELECT site, event, result, list(event_duration ORDER BY event_duration) AS sorted
    FROM site_instance_traces
    WHERE event IS NOT NULL AND result IS NOT NULL AND event_duration >= 0
    GROUP BY site, event, result
)
