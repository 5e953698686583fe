"""The commands and their arguments."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date

from tracekiln.cli import commands
from tracekiln.formats import CSV, FORMATS, TRACE_TYPES
from tracekiln.functions.masking import MASK_METHODS
from tracekiln.options import INSTANCE_TYPES, VM
from tracekiln.profile import DATES
from tracekiln.sources.audit import ALL_LOGS


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tracekiln",
        description="Anonymised workload traces from a cloud's operational records.",
        epilog="@FILE reads further arguments from FILE, one per line. Give secrets that way.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run, format=CSV, gzip=False)
        for add_arguments in groups:
            add_arguments(subparser)
        return subparser

    publishing = (_output, _gzip, _quarantine, _sites, _trace_options)
    instances = command(
        commands.instance_trace, _input, _format, _connection, *publishing
    )
    instances.add_argument(
        "--source", choices=("audit", "cells", "database", "api"), default="audit"
    )

    machines = command(commands.machine_trace, _inputs, _format, *publishing)
    machines.add_argument(
        "--source", choices=("audit", "backups", "backup-table"), default="audit"
    )

    command(commands.stitched_trace, _input, _format, *publishing)

    release = command(commands.release, _input, _run_date, *publishing)
    release.add_argument(
        "--traces", nargs="+", choices=TRACE_TYPES, default=TRACE_TYPES
    )

    command(commands.handout, _input, _run_date, *publishing)
    command(commands.verify_handout, _input, _run_date)
    command(commands.import_release, _input, _output)

    linkage = command(commands.linkage, _input, _output)
    linkage.add_argument(
        "--earlier", required=True, help="the instance trace published before"
    )

    report = command(
        commands.report, _input, _output, _run_date, _sites, _trace_options
    )
    report.add_argument("--source", choices=("release", "audit"), default="release")

    update = command(commands.update, _inputs, _store, _sites, _trace_options)
    update.add_argument(
        "job", choices=("instance-trace", "instance-state", "backup-trace")
    )
    update.add_argument(
        "--delivery", required=True, help="a name; each is applied only once"
    )

    stream = command(commands.stream, _input, _store, _sites, _trace_options)
    stream.add_argument("job", choices=[*commands.TRACE_STREAMS, *commands.MONITORS])
    stream.add_argument(
        "--interval", help="keep running, as in '5 minutes'; else catch up and end"
    )

    cells = command(commands.extract_cells, _input, _output, _connection)
    cells.add_argument("--cells", nargs="+", help="the cell databases")

    dumps = command(commands.extract_dumps, _inputs, _output, _quarantine)
    dumps.add_argument("--backup-pattern", help="what the name of a backup starts with")

    load = command(commands.load_log, _input, _output, _quarantine)
    load.add_argument("log", choices=ALL_LOGS)

    crawl = command(commands.load_crawl, _output, _quarantine)
    crawl.add_argument(
        "--servers", required=True, help="a folder of saved server listings"
    )
    crawl.add_argument(
        "--actions", required=True, help="a folder of saved action responses"
    )

    command(commands.validate, _input, _output, _quarantine)

    flavors = command(commands.flavors, _input, _optional_output)
    flavors.add_argument(
        "--flavor", nargs=4, action="append", metavar=("NAME", "VCPUS", "MB", "GB")
    )

    query = command(commands.query, _input, _optional_output, _sites, _trace_options)
    query.add_argument("name", help="one of those that list-queries shows")
    query.add_argument(
        "--dates",
        nargs="+",
        default=[],
        metavar="NAME=TIME",
        help=f"any of {', '.join(DATES)}",
    )

    command(commands.list_queries)
    return parser


def _input(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="a folder, or a database's JDBC address"
    )


def _inputs(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, nargs="+", help="a data folder, or backup folders"
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="the folder to write below")


def _optional_output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a folder for the whole result; else its start is shown"
    )


def _run_date(parser: ArgumentParser) -> None:
    parser.add_argument("--run-date", type=date.fromisoformat, default=date.today())


def _store(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="the folder of this job's tables"
    )


def _format(parser: ArgumentParser) -> None:
    parser.add_argument("--format", choices=FORMATS, default=CSV)


def _gzip(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--gzip", action="store_true", help="compress the published files"
    )


def _quarantine(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--quarantine", help="for unreadable input; default <output>_quarantine"
    )
    parser.add_argument(
        "--strict", action="store_true", help="stop on unreadable input"
    )


def _connection(parser: ArgumentParser) -> None:
    parser.add_argument("--db-user")
    parser.add_argument("--db-password")


def _sites(parser: ArgumentParser) -> None:
    parser.add_argument("--sites", nargs="+", default=[], metavar="NAME[=TYPE]")
    parser.add_argument(
        "--instance-type", choices=INSTANCE_TYPES, default=VM, help="the default TYPE"
    )


def _trace_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("trace options")
    group.add_argument("--mask-method", choices=MASK_METHODS, default="sha2-salted")
    group.add_argument(
        "--salt", help="needed for traces to link up; by default a random one"
    )
    group.add_argument("--epoch", help="the time from which seconds are counted")
    group.add_argument("--start", help="only actions requested at or after this time")
    group.add_argument("--end", help="only actions requested at or before this time")
    group.add_argument("--cells", nargs="+", help="the cell databases")
    group.add_argument(
        "--rack-pattern", help="a regex that finds the rack in a hypervisor's name"
    )
    group.add_argument("--rack-group", type=int, help="its group that is the rack")
    group.add_argument(
        "--property-names", nargs="+", help="the bare-metal properties to publish"
    )
    group.add_argument(
        "--rack-property", help="the one to replace by a number; may be blank"
    )
    group.add_argument(
        "--backup-pattern", help="a regex that the name of a backup starts with"
    )
    group.add_argument(
        "--all-changes", action="store_true", help="make fuller machine traces"
    )
