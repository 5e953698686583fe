-- Uses: judged_candidates
SELECT host, event_time, event, reason, kept_time, kept_event
FROM judged_candidates
WHERE variant = 'published' AND site = 'vm_east' AND reason IS NOT NULL
