-- Uses: instance_trace_vm
SELECT
    row_number() OVER (
        ORDER BY start_time NULLS FIRST, finish_time, instance_uuid, event NULLS FIRST,
            result NULLS FIRST, host
    )::INT AS row_no,
    instance_uuid, event, start_time, finish_time, result, host
FROM instance_trace_vm
QUALIFY row_no <= 10
