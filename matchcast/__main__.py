"""Run the CLI with ``python -m matchcast`` or ``spark-submit``."""

import sys

from matchcast.cli import main

sys.exit(main())
