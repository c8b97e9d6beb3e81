"""Entry point for ``python -m tripmarts`` and spark-submit."""

import sys

from tripmarts.cli import main

sys.exit(main())
