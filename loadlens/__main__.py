import sys

from loadlens.cli import main

sys.exit(main())
