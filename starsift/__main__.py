"""Entry point for ``python -m starsift``, or ``spark-submit starsift/__main__.py`` on a cluster."""

import sys

from starsift.cli import main

sys.exit(main())
