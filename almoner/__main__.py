"""Entry point for `python -m almoner`; also usable as a spark-submit application script."""

import sys

from almoner.cli import main

sys.exit(main())
