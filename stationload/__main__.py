"""Entry point for `python -m stationload <job>` and `spark-submit`."""

import sys

from stationload.cli import main

if __name__ == "__main__":
    sys.exit(main())
