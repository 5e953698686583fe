-- Uses: audit_changes, matched_events
WITH inserted AS (
    SELECT site, count(*) AS inserted
    FROM audit_changes
    WHERE log = 'audit_action_events' AND change = 'INSERT'
        AND site IN ('vm_east', 'metal_north', 'metal_south')
    GROUP BY site
)
SELECT
    i.site, inserted, count(m.site) AS matched, count(finish_time) AS emitted,
    matched - emitted AS skipped,
    count(finish_time) FILTER (start_time IS NULL) AS no_start,
    count(finish_time) FILTER (host IS NULL) AS no_host
FROM inserted i
LEFT JOIN matched_events m ON m.site = i.site AND m.source = 'audit'
GROUP BY i.site, inserted
