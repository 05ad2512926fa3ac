import sys

from stocktide.cli import main

sys.exit(main())
