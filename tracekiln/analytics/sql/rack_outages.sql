-- Uses: machine_trace_vm
WITH disables AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY rack ORDER BY event_time) AS gap
    FROM (SELECT *,
        count(DISTINCT host) OVER (PARTITION BY rack) AS rack_hosts FROM machine_trace_vm)
    WHERE event = 'DISABLE'
), incidents AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 15 MINUTE)
        OVER (PARTITION BY rack ORDER BY event_time) AS incident
    FROM disables
)
SELECT
    rack, min(event_time) AS started_at, max(event_time) AS last_disabled_at,
    count(DISTINCT host) AS hosts, count(*) AS disables, hosts / rack_hosts AS rack_share
FROM incidents
GROUP BY rack, rack_hosts, incident
HAVING hosts >= 2
