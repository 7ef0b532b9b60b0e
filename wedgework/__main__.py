"""Entry point for `python -m wedgework` and for spark-submit."""

import sys

from wedgework.cli import main

if __name__ == "__main__":
    sys.exit(main())
