"""Entry point for ``python -m menagerie`` and ``spark-submit``."""

import sys

from menagerie.cli import main

if __name__ == "__main__":
    sys.exit(main())
