"""Entry point for ``spark-submit``. Accepts the same arguments as ``python -m tallystar``."""

import sys

from tallystar.cli import main

if __name__ == "__main__":
    sys.exit(main())
