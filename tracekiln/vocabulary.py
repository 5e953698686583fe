"""Constants and predicates for values in the cloud's source records.

Comparisons are exact and case-sensitive: `success` does not match `Success`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADMIN = "admin"
COMPUTE_BINARY = "nova-compute"
LAUNCH_ACTION = "create"
BUILD = "build_instance"
TERMINATE = "terminate_instance"
POWER_ON, POWER_OFF = "power_on", "power_off"
# Events that complete an instance's move to the event's host.
MIGRATION_EVENTS = ("finish_migration", "finish_resize")


def succeeded() -> Column:
    """Return whether the event's `result` indicates success."""
    return F.col("result") == "Success"


def failed() -> Column:
    """Return whether the event's `result` indicates failure."""
    return F.col("result") == "Error"


def is_tenant(owner_col: str) -> Column:
    """Return whether `owner_col` identifies a user or project other than the administrator."""
    return ~F.col(owner_col).isin("", ADMIN)
