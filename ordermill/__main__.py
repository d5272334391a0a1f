"""Entry point for ``python -m ordermill`` and ``spark-submit``."""

import sys

from ordermill.cli import main

sys.exit(main())
