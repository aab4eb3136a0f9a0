"""Runs one corpus job over a data folder and writes its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from profilemill.llm import queries
from profilemill.runtime import build_session
from profilemill.sources.locations import Location

JOBS = {
    "score-quality": queries.quality_scores,
    "score-toxicity": queries.toxicity_severity,
    "judge-urls": queries.url_verdicts,
    "find-near-duplicates": queries.simhash_components,
    "scan-secrets": queries.secret_findings,
    "verify-encoding": queries.bpe_round_trip,
    "pack": queries.packed_sequences,
    "search-exact": queries.top_inner_products,
    "search-approximate": queries.nearest_vectors,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m profilemill.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--data", required=True, help="the folder that holds the tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
    args = parser.parse_args(argv)

    output = Location(spark or build_session(), args.output)
    if output.exists():
        parser.error(f"{output} exists already")
    output.write_table(JOBS[args.job](output.spark, args.data))


if __name__ == "__main__":
    main()
