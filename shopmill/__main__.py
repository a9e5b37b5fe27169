"""Entry point for ``python -m shopmill`` and ``spark-submit``."""

import sys

from shopmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
