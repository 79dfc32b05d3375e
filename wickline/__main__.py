"""Entry point for ``python -m wickline`` and ``spark-submit``."""

import sys

from wickline.cli import main

sys.exit(main())
