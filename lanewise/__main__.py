"""Entry point for `python -m lanewise` and `spark-submit`."""

import sys

from lanewise.cli import main

if __name__ == "__main__":
    sys.exit(main())
