import sys

from presslake.cli import main

sys.exit(main())
