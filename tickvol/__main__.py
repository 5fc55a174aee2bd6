import sys

from tickvol.cli import main

sys.exit(main())
