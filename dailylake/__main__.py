"""Entry point for ``python -m dailylake`` and ``spark-submit``."""

import sys

from dailylake.cli import main

if __name__ == "__main__":
    sys.exit(main())
