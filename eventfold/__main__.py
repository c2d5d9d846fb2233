import sys

from eventfold.cli import main

sys.exit(main())
