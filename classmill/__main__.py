import sys

from classmill.cli import main

sys.exit(main())
