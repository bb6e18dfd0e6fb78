"""Entry point for the corpus jobs: ``python -m tillbook.llm JOB DATA_DIR [options]``."""

import sys

from tillbook import catalog, cli
from tillbook.llm import jobs

if __name__ == "__main__":
    sys.exit(cli.main(offered=catalog.discover_jobs([jobs])))
