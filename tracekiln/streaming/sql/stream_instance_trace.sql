-- Uses: instance_traces
SELECT DISTINCT audit_id, trace.* FROM instance_traces WHERE source = 'audit' AND site = 'vm_east'
