import sys

from stockmart.cli import main

sys.exit(main())
