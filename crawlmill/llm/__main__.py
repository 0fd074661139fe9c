"""Command-line interface for the corpus operators: ``python -m crawlmill.llm JOB TABLES OUT``."""

import argparse
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from crawlmill.llm import queries
from crawlmill.session import build_session
from crawlmill.sources.files import exists, publish
from crawlmill.workspace import temporary_tables

JOBS = {
    "page_texts": queries.page_texts,
    "url_verdicts": queries.url_verdicts,
    "toxicity_scores": queries.toxicity_scores,
    "near_duplicate_classes": queries.near_duplicate_classes,
    "distinct_documents": queries.distinct_documents,
    "personal_data_spans": queries.personal_data_spans,
    "masked_documents": queries.masked_documents,
    "sentence_piece_ids": queries.sentence_piece_ids,
    "sentence_piece_digests": queries.sentence_piece_digests,
    "packed_pieces": queries.packed_pieces,
    "training_sequences": queries.training_sequences,
    "nearest_embeddings": queries.nearest_embeddings,
    "best_scoring_embeddings": queries.best_scoring_embeddings,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job over a folder of tables and write its result to a new Parquet folder."""
    parser = argparse.ArgumentParser(
        prog="crawlmill.llm",
        description=main.__doc__,
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help="listed below")
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        # Fail fast: most jobs do their expensive work before writing any output.
        if exists(spark, args.out_dir):
            raise FileExistsError(f"{args.out_dir} already exists")
        with temporary_tables(spark):
            publish(JOBS[args.job](spark, args.tables_dir), args.out_dir)
    except (OSError, AnalysisException) as error:
        raise SystemExit(f"crawlmill: {error}") from error


if __name__ == "__main__":
    main()
