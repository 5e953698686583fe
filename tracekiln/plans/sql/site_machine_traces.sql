-- The published machine trace of each site.
-- Uses: machine_traces
SELECT * FROM machine_traces WHERE variant = 'published'
