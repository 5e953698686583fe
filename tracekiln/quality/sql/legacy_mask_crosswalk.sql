SELECT
    field_name, raw_value, sha1(raw_value) AS sha1_mask,
    left(sha256($salt || raw_value), 32) AS sha2_mask, count(*) AS instances
FROM (
    SELECT
        unnest(['instance_uuid', 'instance_name', 'user_id', 'project_id', 'host']) AS field_name,
        unnest([uuid, hostname, user_id, project_id, host]) AS raw_value
    FROM cell_instances
)
WHERE raw_value <> ''
GROUP BY field_name, raw_value
