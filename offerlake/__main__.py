import sys

from offerlake.cli import main

sys.exit(main())
