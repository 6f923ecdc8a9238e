"""CLI entry point for ``python -m pairloom`` and ``spark-submit``."""

import sys

from pairloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
