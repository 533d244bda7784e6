"""Entry point for running the corpus jobs with ``python -m tillsight.llm`` or ``spark-submit``."""

import sys

from tillsight.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
