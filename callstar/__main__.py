import sys

from callstar.cli import main

sys.exit(main())
