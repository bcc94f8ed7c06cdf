"""Command-line entry point for the text jobs: ``python -m marginbook.llm JOB DATA_DIR [options]``."""

from marginbook.cli import main
from marginbook.jobs import get_module_jobs
from marginbook.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
