"""Command-line entry point for ``python -m studylake`` and ``spark-submit``."""

import sys

from studylake.cli import main

sys.exit(main())
