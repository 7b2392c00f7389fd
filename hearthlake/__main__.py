"""Entry point for ``python -m hearthlake`` and spark-submit."""

import sys

from hearthlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
