"""Writers for published traces, result tables and quarantined rows."""
