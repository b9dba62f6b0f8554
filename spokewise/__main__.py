"""Entry point for `python -m spokewise` and for `spark-submit`."""

import sys

from spokewise.cli import main

if __name__ == "__main__":
    sys.exit(main())
