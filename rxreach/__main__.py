import sys

from rxreach.cli import main

sys.exit(main())
