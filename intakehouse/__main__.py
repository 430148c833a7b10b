"""Entry point for ``python -m intakehouse`` and ``spark-submit``."""

import sys

from intakehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
