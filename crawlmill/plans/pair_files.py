"""Item-item projection jobs that read a key/item text file."""

from pyspark.sql import DataFrame, SparkSession

from crawlmill.operators.projection import item_pair_count, item_pairs
from crawlmill.plans.sql_terms import WEIGHTS_CTE
from crawlmill.sources.text import read_incidence, read_tsv, write_tsv
from crawlmill.workspace import checkpoint


def save_item_pairs(
    spark: SparkSession, path: str, out_dir: str, min_support: int
) -> DataFrame:
    """Write the pairs that meet ``min_support`` to a new directory as TSV, and return them."""
    write_tsv(item_pairs(read_incidence(spark, path), min_support), out_dir)
    return read_tsv(spark, out_dir, "item_a bigint, item_b bigint, weight bigint")


ITEM_PAIRS_SQL = f"WITH {WEIGHTS_CTE} SELECT * FROM weights WHERE weight >= 2"


def print_item_pair_count(
    spark: SparkSession, path: str, min_support: int
) -> DataFrame:
    """Print the number of pairs that meet ``min_support``, and return it as a single row."""
    count_df = checkpoint(item_pair_count(read_incidence(spark, path), min_support))
    print(count_df.first().n_pairs)
    return count_df


ITEM_PAIR_COUNT_SQL = f"SELECT count(*) AS n_pairs FROM ({ITEM_PAIRS_SQL})"
