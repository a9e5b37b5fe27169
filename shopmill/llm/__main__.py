"""Command-line interface for the corpus jobs: ``python -m shopmill.llm JOB FOLDER``."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from shopmill import cli
from shopmill.llm import jobs


def main(argv: Sequence[str] | None = None) -> int:
    registry = cli.CommandRegistry(
        "shopmill.llm", "Jobs that prepare a text corpus for training."
    )
    registry.add_jobs(cli.find_module_jobs(jobs))
    return cli.main(argv, registry.parser)


if __name__ == "__main__":
    sys.exit(main())
