-- Uses: judged_candidates
SELECT
    site, properties[1] AS rack,
    row_number() OVER (PARTITION BY site ORDER BY rack) - 1 AS rack_number,
    count(DISTINCT host) AS hosts
FROM judged_candidates
WHERE variant = 'published' AND reason IS NULL AND rack IS NOT NULL
GROUP BY site, rack
