-- Per site and uuid, the first INSERT that the administrator does not own.
-- Uses: audit_changes
SELECT *
FROM audit_changes
WHERE log = 'audit_instances' AND change = 'INSERT'
    AND site IN ('vm_east', 'metal_north', 'metal_south')
    AND user_id IS DISTINCT FROM 'admin' AND project_id IS DISTINCT FROM 'admin'
QUALIFY row_number() OVER (PARTITION BY site, uuid ORDER BY audit_id) = 1
