"""Incremental jobs that update a stored result one named batch at a time.

Batches are applied atomically and idempotently: a batch whose name is already committed is
skipped. To recover from an interruption, replay the same batches.
"""
