"""Folder, scratch space and table storage utilities for any file system that Spark supports."""
