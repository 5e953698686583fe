-- Uses: instance_trace_vm, hypervisor_timeline
SELECT
    instance_uuid, event, result, finish_time, e.host, coalesce(state, 'unknown') AS host_state,
    shown.rack, shown.vcpu_capability, event_time AS state_time
FROM instance_trace_vm e
ASOF LEFT JOIN hypervisor_timeline h ON h.host = e.host AND e.finish_time >= h.event_time
