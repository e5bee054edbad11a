"""Entry point for ``python -m lendmill`` and for ``spark-submit``."""

import sys

from lendmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
