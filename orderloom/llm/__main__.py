"""Command-line entry point: ``python -m orderloom.llm JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from orderloom.llm import jobs
from orderloom.session import build_session

JOBS = (
    jobs.archive_pages,
    jobs.check_quality,
    jobs.export_token_ids,
    jobs.find_personal_data,
    jobs.fingerprint_documents,
    jobs.group_duplicate_embeddings,
    jobs.group_near_duplicates,
    jobs.group_spelling_variants,
    jobs.mix_sources,
    jobs.pack_sequences,
    jobs.rate_toxicity,
    jobs.shard_documents,
    jobs.whiten_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its report as Parquet to a new subfolder named after the job."""
    parser = argparse.ArgumentParser(
        prog="orderloom.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument("--input", required=True, help="folder of input tables")
        subparser.add_argument(
            "--output", required=True, help="folder for the report and any files"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    job_kwargs = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(args.job).parameters
        else {}
    )
    args.job(build_session(), args.input, **job_kwargs).write.parquet(
        f"{args.output}/{args.job.__name__}"
    )


if __name__ == "__main__":
    main()
