-- Uses: audit_rows
WITH entries AS (
    SELECT * EXCLUDE (payload), payload IS NOT NULL AS readable, count(*) AS copies
    FROM audit_rows GROUP BY ALL
), compared AS (
    SELECT
        *,
        min(audit_id) OVER (
            PARTITION BY log_name, site, source_table, audit_event_type, audit_changed_at, data
        ) AS first_sent,
        max(audit_changed_at) OVER (PARTITION BY log_name, site ORDER BY audit_id) AS newest
    FROM entries
)
SELECT
    log_name, site, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS repeated,
    count(*) FILTER (NOT readable) AS unreadable,
    count(*) FILTER (readable AND first_sent < audit_id) AS resent,
    count(*) FILTER (audit_changed_at < newest - INTERVAL 1 HOUR) AS late,
    min(audit_changed_at) AS first_change, max(audit_changed_at) AS last_change
FROM compared
GROUP BY log_name, site
