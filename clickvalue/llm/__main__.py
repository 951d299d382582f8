"""Run a corpus job from the command line: ``python -m clickvalue.llm JOB --data-dir DIR``."""

from clickvalue.__main__ import main
from clickvalue.catalog import discover_jobs
from clickvalue.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
