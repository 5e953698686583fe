"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Audit rows can arrive a month late and must never be dropped, so no watermark could safely evict
operator state. The jobs therefore keep their state in a `Store` on shared storage instead of on
executors. Each micro-batch looks up the keys it affects and reads only the pages near those keys.
"""
