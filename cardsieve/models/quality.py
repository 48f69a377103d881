"""Check model convergence and record evaluation metrics on held-out data."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cardsieve.sources.tables import publish

log = logging.getLogger(__name__)

# Each fit should stop at its convergence tolerance. Spark also needs maxIter, so this limit only catches divergence.
ITERATION_GUARD = 5000


def require_convergence(model_name: str, iterations: int) -> None:
    """Log the iteration count, or raise if the fit reached the iteration limit."""
    if iterations >= ITERATION_GUARD:
        raise RuntimeError(
            f"the {model_name} did not converge in {iterations} iterations"
        )
    log.info("the %s converged in %d iterations", model_name, iterations)


def report_metrics(
    spark: SparkSession, model_path: str, **metrics: float | None
) -> None:
    """Log the metrics and write them as a single-row table under `model_path`."""
    log.info("model at %s: %s", model_path, metrics)
    columns = (
        F.lit(value).cast("double").alias(name) for name, value in metrics.items()
    )
    publish(spark.range(1, numPartitions=1).select(*columns), f"{model_path}/quality")


def read_metrics(spark: SparkSession, model_path: str) -> dict[str, float | None]:
    """Read the metrics written by `report_metrics`."""
    return spark.read.parquet(f"{model_path}/quality").first().asDict()
