"""Helpers that replay archived rows into a landing directory to backfill or test a streaming job."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.sources.feed_files import restore_files
from cardsieve.streaming.job import StreamJob


def split_into_batches(
    df: DataFrame, order_col: Column, count: int = 2
) -> list[DataFrame]:
    """Split `df` into `count` batches of similar size by the numeric `order_col`. Nulls go in the first batch."""
    quantiles = [index / count for index in range(1, count)]
    bounds = (
        df.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    ) or []
    batch_index = sum(
        (F.when(order_col > bound, 1).otherwise(0) for bound in bounds), F.lit(0)
    )
    return [df.where(batch_index == index) for index in range(count)]


def replay_files(job: StreamJob, batches: Iterable[DataFrame]) -> DataFrame:
    """Restore each batch of archived lines as text files, running `job` to completion after each batch."""
    for batch_df in batches:
        restore_files(batch_df, job.landing_folder)
        job.catch_up()
    return job.result()


def replay_rows(job: StreamJob, batches: Iterable[DataFrame]) -> DataFrame:
    """Write each batch of typed rows as Parquet files, running `job` to completion after each batch."""
    for batch_df in batches:
        land_rows(batch_df, job.landing_folder)
        job.catch_up()
    return job.result()


def land_rows(df: DataFrame, landing_dir: str) -> None:
    """Append `df` to a landing directory as Parquet."""
    df.write.mode("append").parquet(landing_dir)
