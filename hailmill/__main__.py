"""CLI entry point for ``python -m hailmill`` and ``spark-submit``."""

import sys

from hailmill.cli import main

sys.exit(main())
