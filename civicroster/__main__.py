"""The entry point for ``python -m civicroster`` and for ``spark-submit``."""

import sys

from civicroster.cli import main

if __name__ == "__main__":
    sys.exit(main())
