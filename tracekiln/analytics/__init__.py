"""Workload and fleet reports built from traces and live tables."""
