-- Uses: audit_rows
WITH payloads AS (
    SELECT
        concat_ws('.', log_name, source_table) AS log_name, audit_changed_at, payload,
        count(*) OVER (PARTITION BY log_name, source_table) AS total
    FROM audit_rows WHERE payload IS NOT NULL
), members AS (
    SELECT *, unnest(list_distinct(json_keys(payload))) AS payload_key FROM payloads
)
SELECT
    log_name, payload_key,
    CASE json_type(payload -> payload_key)
        WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
    END AS json_type,
    count(*) AS row_count, count(*) / max(total) AS share,
    min(audit_changed_at) AS first_seen, max(audit_changed_at) AS last_seen
FROM members
GROUP BY 1, 2, 3
