"""CLI entry point for the corpus jobs: `python -m platewise.llm --help`."""

from platewise import cli
from platewise.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs(jobs))
