"""Command-line entry point for running a named query against a data folder."""

import argparse
from collections.abc import Sequence

from tickloom.llm import queries
from tickloom.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.language_predictions,
        queries.quality_scores,
        queries.perplexity_scores,
        queries.simhash_groups,
        queries.benchmark_overlap,
        queries.embedding_neighbours,
        queries.packed_sequences,
        queries.token_export,
    )
}
_QUERIES_REQUIRING_STORAGE = (queries.perplexity_scores, queries.token_export)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tickloom.llm", description="Training data preparation on Spark."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data", help="data folder")
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing some of it",
    )
    parser.add_argument(
        "--target", help="new folder for the n-gram model or the token files"
    )
    args = parser.parse_args(argv)
    query = QUERIES[args.query]
    options = {"target": args.target} if args.target else {}
    if options and query not in _QUERIES_REQUIRING_STORAGE:
        parser.error(
            f"{args.query} stores nothing in a target; use --output to store its result"
        )
    result = query(build_session(), args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
