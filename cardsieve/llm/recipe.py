"""Configuration and helpers shared by the predefined corpus jobs and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.frames import store
from cardsieve.llm.recurrent import Weights
from cardsieve.llm.sharding import ShardTree
from cardsieve.llm.toxicity import train_toxicity
from cardsieve.operators.ordered import with_rank

SHARD_TREE = ShardTree.uniform(regions=2, racks_per_region=2, shards_per_rack=4)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Check whether `doc_id` is in the 20% holdout set reserved for evaluation. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> Weights:
    """Train a toxicity model on `docs`, excluding the labels of the holdout set."""
    return train_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~is_held_out())
    )


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2 and 3 round-robin to sources in code point order, with nulls last."""
    ranked = with_rank(
        store(docs.select("source").distinct()),
        "rank",
        [F.col("source").isNull(), "source"],
    )
    return ranked.select("source", ((F.col("rank") - 1) % 3 + 1).alias("weight"))
