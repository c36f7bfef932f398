"""``python -m adtally``: the command line of :mod:`adtally.cli`."""

import sys

from adtally.cli import main

sys.exit(main())
