"""Command-line entry point for the corpus jobs."""

from shelfpick import cli
from shelfpick.llm.jobs import JOBS

PARSER = cli.build_parser(JOBS, "shelfpick.llm", "Preparing text corpora on Spark.")

if __name__ == "__main__":
    cli.main(parser=PARSER)
