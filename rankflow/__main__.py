"""``python -m rankflow``: see ``rankflow.cli``."""

import sys

from rankflow.cli import main

sys.exit(main())
