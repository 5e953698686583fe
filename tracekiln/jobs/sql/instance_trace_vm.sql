-- Uses: site_instance_traces
SELECT * EXCLUDE (site) FROM site_instance_traces WHERE site = 'vm_east'
