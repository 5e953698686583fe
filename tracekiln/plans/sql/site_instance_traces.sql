-- The instance trace of each site from the audit logs.
-- Uses: instance_traces
SELECT site, trace.* FROM instance_traces WHERE source = 'audit'
