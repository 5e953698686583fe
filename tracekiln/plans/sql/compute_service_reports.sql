-- The last report of each compute service at each instant.
-- Uses: audit_changes
SELECT host, changed_at AS service_time, arg_max(disabled, audit_id) AS disabled
FROM audit_changes
WHERE log = 'audit_services' AND site = 'vm_east' AND "binary" = 'nova-compute'
GROUP BY host, changed_at
