"""CLI command handlers. Each translates parsed arguments into a library call."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tracekiln.analytics.flavors import FLAVORS, Flavor, popularity
from tracekiln.catalog import named_queries
from tracekiln.cloud import Cloud
from tracekiln.functions.masking import Masker
from tracekiln.incremental.backup_trace import IncrementalBackupTrace
from tracekiln.incremental.instance_state import InstanceStateTable
from tracekiln.incremental.instance_trace import IncrementalInstanceTrace
from tracekiln.jobs import handout as handouts
from tracekiln.jobs import instance_trace as instance_jobs
from tracekiln.jobs import loads, release_import, reports
from tracekiln.jobs import machine_trace as machine_jobs
from tracekiln.jobs.output import Output
from tracekiln.jobs.release import publish_release
from tracekiln.options import BACKUP_PATTERN, CELLS, Sites, TraceOptions, require_choice
from tracekiln.plans.instances import TRACE_LOGS
from tracekiln.profile import Profile, use_profile
from tracekiln.quality import logs
from tracekiln.sinks.tables import write_table
from tracekiln.sources.audit import ALL_LOGS, AuditFolder
from tracekiln.sources.backups import (
    list_files_in_folders,
    read_files_from_table,
    read_files_with_archive,
    filter_by_name_pattern,
)
from tracekiln.sources.cells import CellDatabase, read_cell_extract
from tracekiln.sources.published import read_instance_traces
from tracekiln.sources.tables import read_table
from tracekiln.storage.store import Store
from tracekiln.storage.workspace import temporary_workspace
from tracekiln.streaming import alerts, launches, rates, sessions, traces
from tracekiln.streaming.runner import LandingZone

TRACE_STREAMS = {
    "instance-trace": traces.start_instance_trace,
    "machine-trace": traces.start_machine_trace,
}
MONITORS = {
    "hourly-rates": rates.start_hourly_rates,
    "unfinished-events": alerts.start_unfinished_alerts,
    "launch-latency": launches.start_launch_latency,
    "user-sessions": sessions.start_user_sessions,
}
_MAX_DISPLAY_ROWS = 50


def instance_trace(spark: SparkSession, args: Namespace) -> None:
    """Publish the trace of instance events."""
    output = _output_from_args(args)
    options = _options(args)
    if args.source == "audit":
        instance_jobs.publish_from_audit(
            spark, args.input, _sites(args), output, options
        )
    elif args.source == "api":
        instance_jobs.publish_from_api(
            spark, args.input, output, options, args.instance_type
        )
    else:
        if args.source == "database":
            tables = _database_from_args(args).read(spark, options.cells or CELLS)
        else:
            tables = read_cell_extract(spark, args.input, options.cells)
        instance_jobs.publish_from_cells(tables, output, options, args.instance_type)


def machine_trace(spark: SparkSession, args: Namespace) -> None:
    """Publish the trace of machine events."""
    output = _output_from_args(args)
    options = _options(args)
    if args.source == "audit":
        machine_jobs.publish_from_audit(
            spark, _get_single_input(args), _sites(args), output, options
        )
    elif args.source == "backups":
        files_df = list_files_in_folders(spark, args.input)
        has_multiple_dirs = len(args.input) > 1
        machine_jobs.publish_from_backups(
            files_df, args.instance_type, output, options, has_multiple_dirs
        )
    else:
        files_df = read_files_from_table(spark, _get_single_input(args))
        machine_jobs.publish_from_backups(files_df, args.instance_type, output, options)


def stitched_trace(spark: SparkSession, args: Namespace) -> None:
    """Publish one site's hypervisor trace by combining its dumps with subsequent audit logs."""
    if len(sites := list(_sites(args))) > 1:
        raise ValueError("a stitched trace is of one site")
    files_df = read_files_with_archive(spark, args.input)
    sources = (files_df, read_table(spark, args.input, "backup_folders"), args.input)
    machine_jobs.publish_stitched(
        sites[0], *sources, _output_from_args(args), _options(args)
    )


def release(spark: SparkSession, args: Namespace) -> None:
    """Publish both traces for multiple sites to dated folders, using a shared salt."""
    sites, options = _sites(args), _options(args)
    publish_release(
        spark,
        args.input,
        sites,
        _output_from_args(args),
        args.run_date,
        options,
        args.traces,
    )


def handout(spark: SparkSession, args: Namespace) -> None:
    """Publish both traces for multiple sites as named CSV files, with a manifest per site."""
    sites, options = _sites(args), _options(args)
    handouts.publish_handout(
        spark, args.input, sites, _output_from_args(args), args.run_date, options
    )


def verify_handout(spark: SparkSession, args: Namespace) -> None:
    """Verify a handout's files against its manifests."""
    print("verified:", *handouts.verify_handout(spark, args.input, args.run_date))


def import_release(spark: SparkSession, args: Namespace) -> None:
    """Import a handout's CSV files into typed tables, preserving each record's position."""
    release_import.import_release(spark, args.input, args.output)


def linkage(spark: SparkSession, args: Namespace) -> None:
    """Find masked IDs in an instance trace whose events link them to an earlier release."""
    risks_df = reports.check_linkage(spark, args.earlier, args.input, args.output)
    _show(
        risks_df.groupBy("field_name", "linked").count().orderBy("field_name", "linked")
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Report workload and fleet size per month, from any release or from audit logs."""
    if args.source == "release":
        reports.write_release_report(spark, args.input, args.run_date, args.output)
    else:
        reports.write_audit_log_report(
            Cloud(spark, args.input, _sites(args), _options(args)), args.output
        )


def update(spark: SparkSession, args: Namespace) -> None:
    """Apply one batch of new audit rows or backups to a stored result."""
    store = Store(spark, args.store)
    if args.job == "instance-trace":
        batch_dfs = (
            read_table(spark, _get_single_input(args), log.table) for log in TRACE_LOGS
        )
        job = IncrementalInstanceTrace(store, _sites(args), _options(args))
        job.apply(args.delivery, *batch_dfs)
    elif args.job == "instance-state":
        changes_df = read_table(spark, _get_single_input(args), "audit_instances")
        InstanceStateTable(store).apply(args.delivery, changes_df)
    else:
        files_df = list_files_in_folders(spark, args.input)
        job = IncrementalBackupTrace(store, args.instance_type, _options(args))
        job.apply(args.delivery, files_df)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a stored result as files land in a data folder."""
    landing_zone = LandingZone(spark, args.input, args.interval)
    store = Store(spark, args.store)
    if args.job in TRACE_STREAMS:
        TRACE_STREAMS[args.job](
            landing_zone, store, _sites(args), _options(args)
        ).awaitTermination()
    else:
        MONITORS[args.job](landing_zone, store).awaitTermination()


def extract_cells(spark: SparkSession, args: Namespace) -> None:
    """Extract the live tables from the cell databases and show control totals."""
    _show(
        loads.extract_cells(
            spark, _database_from_args(args), args.cells or CELLS, args.output
        )
    )


def extract_dumps(spark: SparkSession, args: Namespace) -> None:
    """Extract tables from folders of SQL dumps and write control totals."""
    files_df = filter_by_name_pattern(
        list_files_in_folders(spark, args.input), args.backup_pattern or BACKUP_PATTERN
    )
    totals_df = loads.extract_dump_tables(
        files_df, args.output, _output_from_args(args).quarantine(spark)
    )
    write_table(totals_df, args.output, "dump_totals")


def load_log(spark: SparkSession, args: Namespace) -> None:
    """Decode one audit log into a typed table."""
    audit_folder = AuditFolder(spark, args.input)
    quarantine = _output_from_args(args).quarantine(spark)
    loads.load_audit_log(audit_folder, ALL_LOGS[args.log], args.output, quarantine)


def load_crawl(spark: SparkSession, args: Namespace) -> None:
    """Load saved API responses into typed tables and report crawl gaps and duplicates."""
    quarantine = _output_from_args(args).quarantine(spark)
    coverage_df = loads.load_api_crawl(
        spark, args.servers, args.actions, args.output, quarantine
    )
    write_table(coverage_df, args.output, "crawl_coverage")


def validate(spark: SparkSession, args: Namespace) -> None:
    """Check all audit logs for duplicate, malformed and late-arriving rows."""
    report_df = logs.validate(
        logs.read_validated_logs(spark, args.input),
        _output_from_args(args).quarantine(spark),
    )
    _show(write_table(report_df, args.output, "audit_log_validation"))


def flavors(spark: SparkSession, args: Namespace) -> None:
    """Show how popular each flavor is in a published instance trace."""
    custom_flavors = [
        Flavor(name, *map(int, size)) for name, *size in args.flavor or []
    ]
    popularity_df = popularity(
        read_instance_traces(spark, args.input), custom_flavors or FLAVORS
    )
    _write_or_show(popularity_df, args.output, "flavor_popularity")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder."""
    queries = named_queries()
    query_fn = queries[require_choice(args.name, queries, "query")]
    dates = dict(date_arg.partition("=")[::2] for date_arg in args.dates)
    previous_profile = use_profile(
        Profile(_sites(args) if args.sites else {}, _options(args), dates)
    )
    try:
        with temporary_workspace(spark):
            _write_or_show(query_fn(spark, args.input), args.output, args.name)
    finally:
        use_profile(previous_profile)


def list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the named queries."""
    for name, query_fn in named_queries().items():
        print(f"{name}: {query_fn.__doc__}")


def _options(args: Namespace) -> TraceOptions:
    arg_values = {
        option.name: getattr(args, option.name, None) for option in fields(TraceOptions)
    }
    overrides = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in arg_values.items()
        if value is not None
    }
    return TraceOptions(masker=Masker(args.mask_method, args.salt), **overrides)


def _sites(args: Namespace) -> Sites:
    if not args.sites:
        raise ValueError("name the sites to read with --sites")
    site_specs = (site.partition("=") for site in args.sites)
    return {
        name: instance_type or args.instance_type
        for name, _, instance_type in site_specs
    }


def _output_from_args(args: Namespace) -> Output:
    return Output(args.output, args.format, args.quarantine, args.strict, args.gzip)


def _database_from_args(args: Namespace) -> CellDatabase:
    credentials = {"user": args.db_user, "password": args.db_password}
    return CellDatabase(
        args.input, {key: value for key, value in credentials.items() if value}
    )


def _get_single_input(args: Namespace) -> str:
    if len(args.input) > 1:
        raise ValueError("only backups can be read from several folders")
    return args.input[0]


def _write_or_show(df: DataFrame, output_dir: str | None, table_name: str) -> None:
    if output_dir:
        write_table(df, output_dir, table_name)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
