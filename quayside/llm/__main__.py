"""Run a corpus job from the command line: ``python -m quayside.llm JOB DATA``."""

import sys

from quayside.cli import jobs_in, main
from quayside.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=jobs_in(jobs)))
