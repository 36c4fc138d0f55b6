"""Run a corpus job: ``python -m cohortflow.llm JOB --input DIR [--output DIR] [--set NAME=VALUE]``."""

from cohortflow.__main__ import main
from cohortflow.llm import jobs
from cohortflow.plans import get_module_jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
