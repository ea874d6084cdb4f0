"""Entry point for spark-submit, which runs scripts rather than modules."""

import sys

from voltframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
