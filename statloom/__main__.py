"""CLI entry point; also the application file for ``spark-submit``."""

import sys

from statloom.cli import main

sys.exit(main())
