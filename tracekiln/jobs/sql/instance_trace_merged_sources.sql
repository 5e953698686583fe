-- Uses: instance_traces
WITH sources AS (
    SELECT trace.*, list_position(['audit', 'cells', 'api'], source) AS precedence
    FROM instance_traces
    WHERE source IN ('cells', 'api') OR (source = 'audit' AND site = 'vm_east')
)
SELECT
    instance_uuid, event, finish_time,
    first(start_time ORDER BY precedence, start_time) FILTER (start_time IS NOT NULL) AS start_time,
    first(result ORDER BY precedence, result) FILTER (result IS NOT NULL) AS result,
    first(host ORDER BY precedence, host) FILTER (host <> '') AS host,
    count(*) FILTER (precedence = 1) AS audit_rows,
    count(*) FILTER (precedence = 2) AS cell_rows,
    count(*) FILTER (precedence = 3) AS api_rows,
    count(DISTINCT nullif(host, '')) > 1 AS host_conflict
FROM sources
GROUP BY instance_uuid, event, finish_time
