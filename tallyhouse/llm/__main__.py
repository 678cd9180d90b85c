"""Entry point for ``python -m tallyhouse.llm`` and for spark-submit."""

from tallyhouse import cli
from tallyhouse.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs(jobs))
