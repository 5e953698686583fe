"""Build anonymised workload traces from OpenStack operational data with Spark."""

from tracekiln.functions.masking import Masker
from tracekiln.options import BAREMETAL, VM, TraceOptions
from tracekiln.profile import Profile, use_profile

__all__ = ["BAREMETAL", "VM", "Masker", "Profile", "TraceOptions", "use_profile"]
