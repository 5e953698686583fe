-- The events of the saved API responses with their servers, unmasked.
SELECT
    'api' AS source, d.event, d.result,
    try_cast(regexp_extract(
        COLUMNS(['start_time', 'finish_time']),
        '^(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$', 1
    ) AS TIMESTAMP),
    s.id AS uuid, s.name AS hostname, s.user_id, s.project_id, s.hypervisor_hostname AS host,
    s.flavor.ram AS memory_mb, s.flavor.disk AS root_gb, s.flavor.vcpus AS vcpus
FROM api_servers s
JOIN (SELECT instance_uuid, unnest(events, recursive := true) FROM api_action_details) d
    ON d.instance_uuid = s.id
