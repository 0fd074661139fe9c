"""Pipeline from raw documents to packed training sequences, built on `crawlmill.llm`.

Each stage takes a SparkSession, the previous stage's output and the input tables directory.
``python -m corpus_pipeline TABLES OUT`` saves each stage's output so an interrupted run can resume.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from crawlmill.llm.jaccard_join import JaccardJoin
from crawlmill.llm.queries import (
    build_packing_manifest,
    read_corpus_table,
    build_packed_sequences,
    fit_toxicity_model,
    redact_personal_data,
)
from crawlmill.session import build_session
from crawlmill.sources.files import is_finished, join_path, publish
from crawlmill.workspace import new_folder, temporary_tables

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5, including those with null or empty text."""
    return fit_toxicity_model(docs, sf_dir).below(docs, 0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated rows and exact or near-duplicate texts, keeping the lowest id per group."""
    return JaccardJoin(docs).deduplicated()


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` for non-null text. Keeps all rows."""
    return redact_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to 1,024-token sequences. Null or empty text yields only an EOS token."""
    return build_packing_manifest(docs)


def fill_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like `pack_sequences`, but return one training-ready row of token ids per sequence."""
    return build_packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet."""
    return apply_stages(spark, sf_dir, new_folder(spark, "pipeline"), STAGES)


def apply_stages(
    spark: SparkSession, sf_dir: str, out_dir: str, stages: Sequence[Stage]
) -> DataFrame:
    """Write each stage's output to ``out_dir/<stage name>`` and return the final output.

    Outputs are published atomically, and stages with existing output are skipped, so ``out_dir``
    must not be reused for a different version of the input tables.
    """
    stage_dirs = [join_path(out_dir, name) for name, _ in stages]
    finished = [is_finished(spark, stage_dir) for stage_dir in stage_dirs]
    if finished != sorted(finished, reverse=True):
        raise FileExistsError(
            f"{out_dir} holds the result of a stage but not that of its input"
        )
    df = read_corpus_table(spark, sf_dir, "documents")
    for (_, stage), stage_dir, is_done in zip(stages, stage_dirs, finished):
        if not is_done:
            with temporary_tables(spark):
                publish(stage(spark, df, sf_dir), stage_dir)
        df = spark.read.parquet(stage_dir)
    return df


def main(argv: Sequence[str] | None = None) -> None:
    """Clean the documents, write them as training sequences, and print each stage's row count."""
    parser = argparse.ArgumentParser(prog="corpus_pipeline", description=main.__doc__)
    parser.add_argument("tables_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument(
        "out_dir", help="gets a folder per stage; name it again to resume"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    stages = [*STAGES[:-1], ("sequences", fill_sequences)]
    try:
        apply_stages(spark, args.tables_dir, args.out_dir, stages)
    except (OSError, AnalysisException) as error:
        raise SystemExit(f"corpus_pipeline: {error}") from error
    for name, _ in stages:
        print(name, spark.read.parquet(join_path(args.out_dir, name)).count(), sep="\t")


if __name__ == "__main__":
    main()
