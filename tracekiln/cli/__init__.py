"""Command-line interface. See `python -m tracekiln --help`."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from tracekiln.cli.arguments import build_parser
from tracekiln.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tracekiln").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (FileNotFoundError, ValueError) as error:
        print(f"tracekiln: {error}", file=sys.stderr)
        return 1
    return 0
