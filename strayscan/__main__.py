"""CLI entry point for `python -m strayscan` and `spark-submit`."""

import sys

from strayscan.cli import main

if __name__ == "__main__":
    sys.exit(main())
