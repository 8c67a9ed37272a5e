"""Run a corpus job: `python -m wickwatch.llm JOB --input FOLDER [--output FOLDER] [--set NAME=VALUE]`."""

from wickwatch.catalog import get_module_jobs
from wickwatch.cli import main
from wickwatch.llm import jobs

if __name__ == "__main__":
    main(available=get_module_jobs(jobs))
