"""Extraction of rack names from hypervisor hostnames."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracekiln.functions.columns import ColumnOrName, as_column

UNKNOWN_RACK = "UNKNOWN"


def extract_rack(host: ColumnOrName, pattern: str | None, group: int = 1) -> Column:
    """Extract `group` from the first `pattern` match in `host`; UNKNOWN if no pattern or match."""
    if not pattern or not group:
        return F.lit(UNKNOWN_RACK)
    rack = F.regexp_extract(host, pattern, group)
    return F.when(as_column(host).rlike(pattern), rack).otherwise(UNKNOWN_RACK)
