-- Uses: instance_traces
SELECT event_id, trace.* FROM instance_traces WHERE source = 'versions'
