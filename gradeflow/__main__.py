"""Entry point for ``python -m gradeflow`` and ``spark-submit``."""

import sys

from gradeflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
