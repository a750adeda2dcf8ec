import sys

from viewsmith.cli import main

sys.exit(main())
