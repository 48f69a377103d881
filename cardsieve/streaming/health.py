"""Streaming data quality monitoring of archived transaction lines, to detect upstream problems."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.loading.feeds import TRANSACTION_FEED
from cardsieve.schemas import FEED_ARCHIVE
from cardsieve.sources.tables import new_label
from cardsieve.streaming.job import StreamJob

VALID = "valid"


@dataclass
class FeedHealth(StreamJob):
    """Counts lines by validation result over sliding windows of arrival time.

    State is one row per window and result regardless of input volume, so it fits in Spark's state store.
    """

    name = "feed-health"
    output_mode = "complete"
    length: str = "7 days"
    slide: str = "1 day"

    def source(self) -> DataFrame:
        lines = TRANSACTION_FEED.check(
            self._parquet_stream(FEED_ARCHIVE, self.landing_folder)
        ).data_lines()
        validation_result = F.coalesce("reason", F.lit(VALID)).alias("verdict")
        return (
            lines.groupBy(
                F.window("received_at", self.length, self.slide), validation_result
            )
            .agg(F.count("*").alias("line_count"))
            .select(
                F.col("window.start").alias("window_start"), "verdict", "line_count"
            )
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        # Spark saves state only if the batch is evaluated, so use a new label to force a write on replay.
        self.warehouse.snapshot_table("feed_health").replace(batch_df, new_label())

    def result(self) -> DataFrame:
        counts = self.warehouse.snapshot_table("feed_health").read()
        window_total = F.sum("line_count").over(Window.partitionBy("window_start"))
        return counts.withColumn("line_share", F.col("line_count") / window_total)
