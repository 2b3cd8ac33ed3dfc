"""Command-line interface for the corpus jobs. See ``python -m starload.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from starload.catalog import get_job_description
from starload.llm import jobs
from starload.session import build_session

_JOBS = [
    jobs.document_languages,
    jobs.document_toxicity,
    jobs.document_licenses,
    jobs.document_duplicates,
    jobs.document_fingerprints,
    jobs.document_token_counts,
    jobs.embedding_duplicates,
    jobs.source_mix,
    jobs.chat_windows,
    jobs.packing_layout,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m starload.llm", description="Run one job over a corpus."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for job in _JOBS:
        command = commands.add_parser(
            job.__name__,
            help=get_job_description(job),
            description=get_job_description(job),
        )
        command.add_argument(
            "--data", required=True, metavar="FOLDER", help="holds the input tables"
        )
        command.add_argument(
            "--result",
            required=True,
            metavar="FOLDER",
            help="a new folder for the Parquet result",
        )
        command.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(options.master), options.data).write.parquet(
        options.result
    )


if __name__ == "__main__":
    main()
