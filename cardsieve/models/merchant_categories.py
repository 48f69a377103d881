"""Predict a merchant's category from its name.

Uses a decision list (Yarowsky, 1994) over character n-grams: the n-gram most strongly associated with one
category among other merchants determines the prediction. Each merchant's own record is subtracted from the
counts, so predictions are leave-one-out and the accuracy estimate is free of label leakage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.models.quality import report_metrics
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.keys import top_n_per_key
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import publish

NGRAM_LENGTHS = (3, 4, 5, 6)

# Pseudocount added to the confidence denominator to down-weight rare n-grams.
SMOOTHING = 2


def predict_categories(merchants: DataFrame, model_path: str) -> DataFrame:
    """Return each named merchant's `recorded_category` and leave-one-out `predicted_category`."""
    recorded = F.col("recorded_category")
    category = F.col("category")
    named_merchants = merchants.where(F.isnotnull("merchant_name")).select(
        "merchant_number",
        "merchant_name",
        F.col("merchant_category").alias("recorded_category"),
    )
    ngrams = _explode_ngrams(materialize(named_merchants))
    category_counts = (
        ngrams.where(recorded.isNotNull())
        .groupBy("fragment", recorded.alias("category"))
        .count()
    )
    # Leaving one merchant out reduces a single count by one, so only the top two categories per n-gram are needed.
    top_categories = top_n_per_key(
        category_counts, ["fragment"], [F.desc("count"), "category"], 2, "place"
    ).drop("place")
    totals = category_counts.groupBy("fragment").agg(F.sum("count").alias("total"))
    model = publish(top_categories.join(totals, "fragment"), f"{model_path}/fragments")

    support = F.col("count") - category.eqNullSafe(recorded).cast("int")
    confidence = support / (
        F.col("total") - recorded.isNotNull().cast("int") + SMOOTHING
    )
    sort_key = F.when(
        support > 0, F.struct(F.col("fragment") == "", -confidence, category)
    )
    predictions = materialize(
        lookup_join(ngrams, model, ["fragment"], "left")
        .groupBy(*named_merchants.columns)
        .agg(F.min_by(category, sort_key).alias("predicted_category"))
    )
    is_correct = recorded.eqNullSafe(F.col("predicted_category")).cast("int")
    metrics = predictions.where(recorded.isNotNull()).agg(
        F.count("*").alias("merchants"), F.avg(is_correct).alias("accuracy")
    )
    report_metrics(merchants.sparkSession, model_path, **metrics.first().asDict())
    return predictions


def _explode_ngrams(merchants: DataFrame) -> DataFrame:
    """Explode each name into distinct fragments: the full name, its character n-grams and the empty string.

    Every name includes the empty string, so the most frequent category serves as the fallback.
    """
    name = F.concat(F.lit("^"), F.upper("merchant_name"), F.lit("$"))
    starts = F.sequence(F.lit(1), F.length(name) - 1)
    ngrams = F.transform(
        starts,
        lambda start: F.array(
            *(F.substring(name, start, size) for size in NGRAM_LENGTHS)
        ),
    )
    return merchants.withColumn(
        "fragment",
        F.explode(F.array_union(F.array(F.lit(""), name), F.flatten(ngrams))),
    )
