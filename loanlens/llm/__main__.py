"""Entry point for ``python -m loanlens.llm`` and for ``spark-submit``."""

import sys

from loanlens.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
