import sys

from spendloom.cli import main

sys.exit(main())
