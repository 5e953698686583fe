WITH ratios AS (
    SELECT
        host, date_diff('microsecond', start_time, finish_time)::DOUBLE AS duration,
        duration / median(duration) OVER (PARTITION BY event) AS ratio
    FROM cell_action_events
    WHERE event IS NOT NULL AND result = 'Success' AND host <> '' AND finish_time > start_time
)
SELECT
    host, count(*) AS events, median(ratio) AS slowdown,
    count(*) >= 5 AND round(slowdown, 6) > 2 AS is_slow
FROM ratios
GROUP BY host
