"""Entry point for `python -m voltframe`."""

import sys

from voltframe.cli import main

sys.exit(main())
