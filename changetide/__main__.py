"""Entry point for ``python -m changetide``."""

import sys

from changetide.cli import main

sys.exit(main())
