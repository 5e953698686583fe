"""Entry point for `python -m tracekiln` and for spark-submit."""

import sys

from tracekiln.cli import main

if __name__ == "__main__":
    sys.exit(main())
