"""Entry point for ``python -m promptmill``."""

import sys

from promptmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
