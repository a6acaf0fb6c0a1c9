"""Run a text job from the command line: `python -m citeloom.llm JOB`."""

from citeloom.cli import main
from citeloom.jobs import discover_jobs
from citeloom.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
