"""Cloud profile for the sample tables. The salt is a dummy value for testing."""

from __future__ import annotations

from tracekiln import BAREMETAL, VM, Masker, Profile, TraceOptions

VM_SITES = {"vm_east": VM}
SITES = VM_SITES | {"metal_north": BAREMETAL, "metal_south": BAREMETAL}
SALT = "pepper"
OPTIONS = TraceOptions(masker=Masker(salt=SALT))
PROFILE = Profile(
    SITES,
    OPTIONS,
    {
        "period_start": "2024-02-01",
        "period_end": "2024-04-30T23:59:59",
        "release": "2024-07-01",
        "previous_release": "2024-03-01",
        "training_end": "2024-05-01",
        "history_start": "2024-01-01",
        "forecast_start": "2024-06-03",
    },
)
