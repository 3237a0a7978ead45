"""Run one corpus operator with its production settings: ``python -m ordermart.llm --help``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ordermart.llm import queries
from ordermart.session import build_session

COMMANDS = (
    queries.simhash_groups,
    queries.repeated_substrings,
    queries.line_frequency_verdicts,
    queries.quality_scores,
    queries.language_predictions,
    queries.benchmark_contamination,
    queries.pii_spans,
    queries.formatted_chats,
    queries.sentence_piece_ids,
    queries.packed_token_digests,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="ordermart.llm", description="Run a corpus operator."
    )
    parser.add_argument(
        "--master", help="Spark master; default: the one spark-submit names"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder of <table>.parquet data sets"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result as Parquet"
        )
    args = parser.parse_args(argv)
    args.query(spark or build_session(args.master), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
