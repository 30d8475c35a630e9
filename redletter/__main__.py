"""Entry point for ``python -m redletter`` and for ``spark-submit``."""

import sys

from redletter.cli import main

if __name__ == "__main__":
    sys.exit(main())
