WITH RECURSIVE links AS (
    SELECT user_id, project_id, count(*) AS instances
    FROM cell_instances
    WHERE user_id NOT IN ('', 'admin') AND project_id NOT IN ('', 'admin')
    GROUP BY user_id, project_id
), reach (project_id, reached) AS (
    SELECT project_id, project_id FROM links
    UNION
    SELECT r.project_id, b.project_id
    FROM reach r JOIN links a ON a.project_id = r.reached JOIN links b ON b.user_id = a.user_id
), labelled AS (
    SELECT * FROM links
    JOIN (SELECT project_id, min(reached) AS community FROM reach GROUP BY project_id)
        USING (project_id)
), sizes AS (
    SELECT
        community, count(DISTINCT user_id) AS users, count(DISTINCT project_id) AS projects,
        sum(instances)::BIGINT AS instances
    FROM labelled GROUP BY community
)
SELECT DISTINCT
    unnest(['user', 'project']) AS member_type, unnest([user_id, project_id]) AS member_id, sizes.*
FROM labelled JOIN sizes USING (community)
