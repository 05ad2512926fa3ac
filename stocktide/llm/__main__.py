"""Command-line interface: ``python -m stocktide.llm QUERY --data DIR --output DIR``."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stocktide.errors import StocktideError
from stocktide.llm import queries
from stocktide.session import build_session

QUERIES = {
    "url-verdicts": queries.url_verdicts,
    "document-shards": queries.document_shards,
    "source-mix": queries.source_mix,
    "language-model-scores": queries.language_model_scores,
    "shingle-components": queries.shingle_components,
    "token-round-trip": queries.token_round_trip,
    "nearest-embeddings": queries.nearest_embeddings,
    "toxicity-scores": queries.toxicity_scores,
    "embedding-duplicates": queries.embedding_duplicates,
    "personal-data": queries.personal_data,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one query and write its result as Parquet. The exit code is 1 for a ``StocktideError``."""
    parser = argparse.ArgumentParser(
        prog="stocktide.llm",
        description="queries:\n"
        + "\n".join(f"  {name:24}{query.__doc__}" for name, query in QUERIES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of the above"
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="DIR",
        help="the folder with the corpus's Parquet tables",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="DIR",
        help="a new folder for the result, as Parquet",
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"stocktide {options.query}"
    )
    try:
        QUERIES[options.query](spark, options.data).write.parquet(options.output)
    except StocktideError as error:
        print(f"stocktide: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
