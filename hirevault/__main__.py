"""CLI entry point, also usable with ``spark-submit``."""

import sys

from hirevault.cli import main

if __name__ == "__main__":
    sys.exit(main())
