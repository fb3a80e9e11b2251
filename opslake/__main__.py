import sys

from opslake.cli import main

sys.exit(main())
