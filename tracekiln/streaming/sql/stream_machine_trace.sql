-- Uses: machine_trace_vm
SELECT * EXCLUDE (rack) FROM machine_trace_vm
