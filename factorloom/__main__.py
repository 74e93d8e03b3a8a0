"""CLI entry point. Run `python -m factorloom`, or pass this file to spark-submit."""

import sys

from factorloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
