"""Run one corpus job and write its result as Parquet."""

from __future__ import annotations

import argparse

from tallyward.llm.queries import JOBS
from tallyward.session import build_session

parser = argparse.ArgumentParser(prog="python -m tallyward.llm", description=__doc__)
parser.add_argument("job", choices=JOBS, metavar="job", help=", ".join(JOBS))
parser.add_argument("corpus", help="folder of the corpus tables")
parser.add_argument("output", help="new folder for the result")
options = parser.parse_args()
JOBS[options.job](
    build_session(f"tallyward {options.job}"), options.corpus
).write.parquet(options.output)
