import sys

from cartload.cli import main

sys.exit(main())
