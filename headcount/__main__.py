"""Entry point for ``python -m headcount`` and ``spark-submit``."""

import sys

from headcount.cli import main

sys.exit(main())
