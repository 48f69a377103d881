"""Card transaction screening on Apache Spark: ingest feeds, apply rules and publish alerts."""

__version__ = "0.1.0"
