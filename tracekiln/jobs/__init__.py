"""Batch jobs that read their input, quarantine unreadable data and write their output."""
