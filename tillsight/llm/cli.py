"""The command line of the corpus jobs."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from tillsight.errors import TillsightError
from tillsight.llm import queries
from tillsight.session import build_session
from tillsight.sources.store import Store

JOBS = (
    queries.identified_languages,
    queries.near_duplicate_groups,
    queries.personal_data_report,
    queries.file_licences,
    queries.mixed_sources,
    queries.packed_pieces,
    queries.stored_tokens,
    queries.archived_pages,
    queries.nearest_neighbours,
    queries.top_inner_products,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tillsight.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        job_parser.add_argument(
            "--data", default=".", help="folder of the input tables"
        )
        job_parser.add_argument("--out", required=True, help="folder of the results")
        job_parser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status.

    The result table is written to ``OUT/results/<job>`` and any archives or shards to
    ``OUT/files/<job>``. Both are committed atomically as a new version; earlier versions are kept.
    """
    args = _build_parser().parse_args(argv)
    spark = build_session(f"tillsight {args.name}")
    try:
        with Store(spark, args.out).replacing_together() as store:
            if "out_dir" in inspect.signature(args.job).parameters:
                with store.replacing(f"files/{args.name}") as out_dir:
                    result = args.job(spark, args.data, out_dir)
            else:
                result = args.job(spark, args.data)
            stored = store.write(f"results/{args.name}", result)
    except TillsightError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    stored.show()
    return 0
