"""CLI entry point for ``python -m areapulse``."""

import sys

from areapulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
