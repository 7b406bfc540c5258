"""Entry point for ``python -m corpuslab``; this file can also be passed to ``spark-submit``."""

import sys

from corpuslab.cli import main

sys.exit(main())
