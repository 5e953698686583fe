"""Tests for tracekiln."""
