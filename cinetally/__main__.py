import sys

from cinetally.cli import main

sys.exit(main())
