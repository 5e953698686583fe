-- Uses: site_instance_traces
SELECT * FROM site_instance_traces WHERE site <> 'vm_east'
