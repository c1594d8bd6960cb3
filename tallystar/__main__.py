"""Entry point for ``python -m tallystar``."""

import sys

from tallystar.cli import main

if __name__ == "__main__":
    sys.exit(main())
