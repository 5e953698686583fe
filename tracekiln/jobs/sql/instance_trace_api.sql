-- Uses: instance_traces
SELECT trace.* FROM instance_traces WHERE source = 'api'
