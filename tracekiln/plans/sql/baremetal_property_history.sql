-- Uses: audit_changes
WITH names AS (
    SELECT site, text_id, last(property_name ORDER BY audit_id) AS name
    FROM audit_changes WHERE log = 'properties' GROUP BY site, text_id
), instants AS (
    SELECT c.site, computehost_id, name, changed_at, capability_value, change = 'DELETE' AS deleted
    FROM audit_changes c
    JOIN names n ON n.site = c.site AND n.text_id = c.property_id
    WHERE log = 'capabilities' AND computehost_id IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY c.site, computehost_id, name, changed_at ORDER BY audit_id DESC
    ) = 1
), islands AS (
    SELECT
        *, lead(changed_at) OVER history AS next_time,
        lead(if(deleted, 'delete', 'change')) OVER history AS next_kind,
        row_number() OVER history - row_number() OVER (
            PARTITION BY site, computehost_id, name, deleted, capability_value ORDER BY changed_at
        ) AS island
    FROM instants
    WINDOW history AS (PARTITION BY site, computehost_id, name ORDER BY changed_at)
)
SELECT
    site, computehost_id, name AS property_name, min(changed_at) AS valid_from,
    last(next_time ORDER BY changed_at) AS valid_to, capability_value,
    last(next_kind ORDER BY changed_at) AS ended_by
FROM islands
WHERE NOT deleted
GROUP BY site, computehost_id, name, capability_value, island
