import sys

from tallygram.cli import main

sys.exit(main())
