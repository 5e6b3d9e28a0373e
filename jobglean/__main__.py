import sys

from jobglean.cli import main

sys.exit(main())
