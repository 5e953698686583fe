-- Uses: instance_traces
SELECT trace.* FROM instance_traces WHERE source = 'period' AND site = 'vm_east'
