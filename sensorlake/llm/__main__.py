"""Command-line interface: ``python -m sensorlake.llm QUERY DATA_DIR ...``."""

import argparse
import inspect
from collections.abc import Sequence

from sensorlake.llm import queries
from sensorlake.session import build_session

QUERIES = (
    queries.minhash_near_dedup,
    queries.language_id,
    queries.suffix_array_dedup,
    queries.exact_top_k,
    queries.warc_round_trip,
    queries.harmonic_packing,
    queries.personal_data,
    queries.quality_rules,
    queries.min_cost_resharding,
    queries.sentencepiece_round_trip,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "sensorlake.llm", description="Operators for text corpora."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            query.__name__, help=summary, description=description
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir", metavar="DATA_DIR", help="the folder of the input tables"
        )
        subparser.add_argument("--output", help="a new folder for all rows, as Parquet")
        for option in list(inspect.signature(query).parameters)[2:]:
            subparser.add_argument(f"--{option.replace('_', '-')}")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a query and either write its result as Parquet or show the first rows."""
    options = vars(_build_parser().parse_args(arguments))
    query = options.pop("query")
    output = options.pop("output")
    result_df = query(build_session(f"sensorlake {query.__name__}"), **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
