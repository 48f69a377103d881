"""Mine candidate rules: itemsets with high support and lift for confirmed fraud."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.models.features import LARGE_AMOUNT, TINY_AMOUNT, is_night
from cardsieve.rules.disputes import with_fraud_label
from cardsieve.rules.screening import ALERT_FLAG_COLUMNS
from cardsieve.sources.scratch import materialize


def mine_rules(
    screened: DataFrame,
    disputes: DataFrame,
    min_frauds: int = 5,
    min_fraud_share: Fraction = Fraction(1, 100),
    min_lift: int = 3,
) -> DataFrame:
    """Return every itemset (`traits`) that meets the minimum fraud support and has a lift of at least `min_lift`.

    A transaction has at most seven items, and there are few distinct combinations. Transactions are therefore
    pre-aggregated by combination in one pass, and only those counts are exploded into all subsets.
    """
    counts = [
        F.count("*").alias("transaction_count"),
        F.count_if("is_fraud").alias("fraud_count"),
    ]
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("transaction_count", "fraud_count")
    ]
    combinations = materialize(
        with_fraud_label(screened, disputes)
        .groupBy(_rule_items().alias("traits"))
        .agg(*counts)
    )
    total_rows, total_frauds = combinations.agg(*sums).first()

    masks = F.sequence(
        F.lit(0), F.call_function("shiftleft", F.lit(1), F.size("traits")) - 1
    )
    subset = F.filter("traits", lambda _, position: F.getbit("mask", position) == 1)
    rules = (
        combinations.withColumn("traits", F.sort_array(F.array_compact("traits")))
        .withColumn("mask", F.explode(masks))
        .where(F.col("mask") > 0)
        .groupBy(F.array_join(subset, "&").alias("traits"))
        .agg(*sums)
    )
    observed = F.col("fraud_count").cast("decimal(38,0)") * total_rows
    expected = F.col("transaction_count").cast("decimal(38,0)") * total_frauds
    return (
        rules.where(
            F.col("fraud_count")
            >= max(min_frauds, ceil(total_frauds * min_fraud_share))
        )
        .where(observed >= expected * min_lift)
        .withColumn(
            "lift", F.try_divide(observed.cast("double"), expected.cast("double"))
        )
    )


def _rule_items() -> Column:
    amount = F.col("transaction_amount")
    conditions = {
        "tiny": amount <= TINY_AMOUNT,
        "large": amount >= LARGE_AMOUNT,
        "night": is_night(),
    }
    return F.array(
        F.concat(F.lit("category="), F.col("merchant_category").cast("string")),
        F.concat(F.lit("state="), F.upper("merchant_state")),
        *(F.when(condition, name) for name, condition in conditions.items()),
        *(F.when(F.col(flag), flag) for flag in ALERT_FLAG_COLUMNS),
    )
