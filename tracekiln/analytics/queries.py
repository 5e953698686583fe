"""Named analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracekiln.analytics import (
    events,
    flavors,
    fleet,
    graphs,
    neighbours,
    placement,
    replay,
    requests,
    sketches,
    tenants,
    usage,
    utilization,
)
from tracekiln.cloud import Cloud
from tracekiln.jobs import reports
from tracekiln.options import BAREMETAL, VM
from tracekiln.plans.instances import is_baremetal
from tracekiln.sinks.tables import write_table
from tracekiln.sources.tables import read_table
from tracekiln.storage.workspace import materialize, create_scratch_dir


def flavor_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of traced VMs for each standard flavor."""
    return flavors.popularity(Cloud(spark, data_dir).instance_trace(VM))


def instance_flavors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traced VM with its standard flavor, if it has one."""
    return flavors.first_flavor_per_instance(Cloud(spark, data_dir).instance_trace(VM))


def trace_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the VM trace in published order."""
    return events.preview(Cloud(spark, data_dir).instance_trace(VM))


def instance_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per instance with its start time, initial host, end time and outcome."""
    return events.lifetimes(Cloud(spark, data_dir).instance_trace())


def event_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration statistics per event type and site."""
    return events.duration_percentiles(Cloud(spark, data_dir).instance_trace())


def daily_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and trailing weekly failure rates per event type."""
    return events.daily_error_rates(Cloud(spark, data_dir).instance_trace())


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition probabilities and delays between consecutive events on a VM."""
    return events.transitions(Cloud(spark, data_dir).instance_trace(VM))


def action_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait time, run time, outcome and slowest event of each action."""
    return requests.latency(*_read_actions_and_events(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed actions per instance, with their recovery times."""
    return requests.failure_streaks(*_read_actions_and_events(spark, data_dir))


def instance_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every instance migration between hypervisors."""
    return requests.migrations(*_read_actions_and_events(spark, data_dir))


def slow_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hypervisors whose events take much longer than the fleet median for their type."""
    return requests.slow_hosts(read_table(spark, data_dir, "cell_action_events"))


def project_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute instance, vCPU and memory hours and the usage rank per project and month."""
    return usage.monthly_usage(read_table(spark, data_dir, "cell_instances"))


def daily_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peaks of concurrent instances and vCPUs."""
    return usage.daily_peaks(read_table(spark, data_dir, "cell_instances"))


def lifetime_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves by instance size, treating running instances as right-censored."""
    return usage.survival(read_table(spark, data_dir, "cell_instances"))


def project_coresidency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find projects that shared hypervisors at the same time, with the overlap duration."""
    return neighbours.coresidency(read_table(spark, data_dir, "cell_instances"))


def launch_interarrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the burstiness of each project's launch requests."""
    return tenants.launch_interarrivals(read_table(spark, data_dir, "cell_instances"))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly user retention, with cohorts based on each user's first request."""
    return tenants.cohort_retention(read_table(spark, data_dir, "cell_actions"))


def fleet_capacity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute installed and usable hypervisor capacity at the end of each day."""
    return fleet.daily_capacity(Cloud(spark, data_dir).machine_trace(VM))


def host_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uptime, downtime and outages for each physical machine."""
    return fleet.availability(Cloud(spark, data_dir).machine_events())


def rack_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents in which several hypervisors in the same rack went down together."""
    return fleet.rack_outages(Cloud(spark, data_dir).machine_trace(VM))


def events_with_host_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich instance events with the hypervisor's state, rack and capacity as of event time."""
    cloud = Cloud(spark, data_dir)
    return placement.with_host_state(cloud.instance_trace(VM), cloud.machine_trace(VM))


def host_peak_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak vCPU overcommit of each hypervisor."""
    cloud = Cloud(spark, data_dir)
    lifetimes = events.lifetimes(cloud.instance_trace(VM))
    return placement.peak_allocation(lifetimes, cloud.machine_trace(VM)).drop("site")


def baremetal_node_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage per bare-metal node type."""
    cloud = Cloud(spark, data_dir)
    lifetimes = events.lifetimes(cloud.instance_trace(BAREMETAL))
    return placement.node_type_usage(lifetimes, cloud.machine_trace(BAREMETAL))


def workload_replay_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a replay schedule of each instance's running and stopped intervals per host."""
    trace = Cloud(spark, data_dir).instance_trace()
    return reports.write_replay_schedule(trace, create_scratch_dir(spark, "tables"))


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the affected workload and failed events for each machine outage."""
    cloud = Cloud(spark, data_dir)
    return replay.outage_impact(
        materialize(cloud.instance_trace()), cloud.machine_events()
    )


def cloud_utilization_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usable capacity, usage, excess load and idle host hours per site and day."""
    cloud = Cloud(spark, data_dir)
    traces = materialize(cloud.instance_trace()), cloud.machine_events()
    return utilization.daily_utilization(*traces, is_baremetal(cloud.sites))


def monthly_cloud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the workload, busiest host and machine count per site and month."""
    return reports.write_audit_log_report(
        Cloud(spark, data_dir), create_scratch_dir(spark, "tables")
    )


def host_migration_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of hypervisors linked by instance migrations."""
    return graphs.migration_domains(instance_migrations(spark, data_dir))


def user_project_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities of users and projects linked by instance ownership."""
    return graphs.ownership_communities(read_table(spark, data_dir, "cell_instances"))


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and overall active users and instances from persisted sketches."""
    daily_sketches = sketches.daily_activity(
        read_table(spark, data_dir, "cell_actions")
    )
    persisted = write_table(
        daily_sketches, create_scratch_dir(spark, "tables"), "daily_activity"
    )
    return sketches.active_counts(persisted)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly duration quantiles per event type."""
    return sketches.weekly_duration_quantiles(
        read_table(spark, data_dir, "cell_action_events")
    )


def approx_heavy_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the instances, users and projects that each account for at least 1% of requests."""
    actions = read_table(spark, data_dir, "cell_actions")
    heavy_hitters = sketches.heavy_hitters(
        actions, ["instance_uuid", "user_id", "project_id"]
    )
    return heavy_hitters.withColumnRenamed("count", "actions")


def _read_actions_and_events(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("cell_actions", "cell_action_events")
    ]
