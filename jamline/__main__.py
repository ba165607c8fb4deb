"""Entry point for ``python -m jamline`` and ``spark-submit``."""

import sys

from jamline.cli import main

if __name__ == "__main__":
    sys.exit(main())
