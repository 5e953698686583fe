WITH requests AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS gap
    FROM cell_actions
    WHERE created_at IS NOT NULL AND user_id NOT IN ('', 'admin')
), sessions AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
        OVER (PARTITION BY user_id ORDER BY created_at) AS number
    FROM requests
)
SELECT
    user_id, min(created_at) AS started_at, max(created_at) AS last_action_at,
    count(*) AS actions, count(*) FILTER (action = 'create') AS launches
FROM sessions
GROUP BY user_id, number
