"""CLI entry point. Run ``python -m mirrorhouse``, or pass this file to ``spark-submit``."""

import sys

from mirrorhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
