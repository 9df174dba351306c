"""CLI entry point for ``python -m codemill`` and ``spark-submit``."""

import sys

from codemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
