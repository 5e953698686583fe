"""Build the machine trace from audit logs for either instance type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tracekiln.formats import machine_layout
from tracekiln.options import BAREMETAL, VM, TraceOptions
from tracekiln.plans import baremetal, hypervisors
from tracekiln.plans.machines import machine_trace

MACHINE_LOGS = {VM: hypervisors.LOGS, BAREMETAL: baremetal.LOGS}


def build_audit_machine_trace(
    logs: Sequence[DataFrame], instance_type: str, options: TraceOptions
) -> DataFrame:
    """Build each site's machine trace from the decoded `MACHINE_LOGS` for `instance_type`."""
    candidates = audit_candidates(logs, instance_type, options)
    return machine_trace(
        candidates, "site", machine_layout(instance_type, options), options
    )


def audit_candidates(
    logs: Sequence[DataFrame], instance_type: str, options: TraceOptions
) -> DataFrame:
    """Generate candidate machine events from the audit logs for `instance_type`."""
    if instance_type == BAREMETAL:
        return baremetal.candidates(
            *logs, machine_layout(BAREMETAL, options), options.all_changes
        )
    nodes, services = logs
    return hypervisors.candidates(
        hypervisors.node_states(nodes, options),
        hypervisors.service_states(services),
        options,
    )
