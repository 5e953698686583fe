"""Readers for audit logs, live tables, saved API responses, backups and published traces."""
