WITH weeks AS (
    SELECT user_id, date_trunc('week', created_at)::DATE AS week
    FROM cell_actions
    WHERE created_at IS NOT NULL AND user_id NOT IN ('', 'admin')
), cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM weeks GROUP BY user_id
)
SELECT
    cohort_week, ((week - cohort_week) // 7)::INT AS week_offset,
    count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id)
GROUP BY cohort_week, week, cohort_users
