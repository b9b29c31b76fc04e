"""Run one corpus operator as a job: ``python -m patronage.llm JOB TABLES OUTPUT``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from patronage.llm import queries
from patronage.session import build_session

JOBS = (
    queries.similar_document_groups,
    queries.document_languages,
    queries.document_shards,
    queries.benchmark_contamination,
    queries.document_quality,
    queries.url_verdicts,
    queries.token_round_trip,
    queries.token_counts,
    queries.texts_without_boilerplate,
    queries.texts_without_repeats,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the selected job's result as Parquet. Fail if the output directory already exists."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    job(build_session(), **options).write.parquet(output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "python -m patronage.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        summary = job.__doc__.partition("\n")[0]
        command = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument(
            "folder", metavar="TABLES", help="the folder of the corpus's tables"
        )
        command.add_argument(
            "output", metavar="OUTPUT", help="a new folder for the result"
        )
        if job in (queries.token_round_trip, queries.token_counts):
            command.add_argument(
                "--tokenizers", help="their folder, if not that of TOKENIZER_DIR"
            )
        if job is queries.token_counts:
            command.add_argument(
                "--cache", help="a folder that keeps the counts for later runs"
            )
    return parser


if __name__ == "__main__":
    main()
