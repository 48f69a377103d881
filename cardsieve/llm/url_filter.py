"""Filtering captured URLs by block and allow lists as they stood at the time of each fetch.

A list is a log of dated changes. Its entries become validity intervals, and each capture is joined to the
intervals that were open when it was fetched. Only built-in functions run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.frames import pack_rows, store, unpack_rows
from cardsieve.operators.joins import lookup_join

# Time is cut into periods, so that a capture meets only the few intervals of a rule that are near it.
PERIOD_DAYS = 32

# An optional scheme and user, the host, an optional port, and the path.
_URL_PATTERN = (
    r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)[^/?#]*([^?#]*)"
)
_RULE_KEY = ["host", "path", "list_name", "action"]
_CAPTURE_KEY = ["host", "path", "fetched_at"]


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """When each entry was in force: from `valid_from` up to but excluding `valid_to`, which is null while it is.

    A change has a `list_name`, a `pattern` such as `example.com` or `example.com/ads`, an `action` of "block" or
    "allow", the time `changed_at`, and whether the entry is `listed` from then on. Listing an entry again opens a
    new interval. If it is both listed and delisted at one time, listing wins. A change without a host, a known
    action, a time or a direction is ignored, and repeated changes count once.
    """
    host, path = _parse_host_and_path(F.col("pattern"))
    events = changes.select(host, path, "list_name", "action", "changed_at", "listed")
    events = events.where("host != '' AND action IN ('block', 'allow')").dropna(
        subset=["changed_at", "listed"]
    )
    events = events.groupBy(*_RULE_KEY, F.col("changed_at").alias("valid_from")).agg(
        F.max("listed").alias("listed")
    )
    events = events.withColumn("period", _time_bucket(F.col("valid_from")))

    # The next change is sought within the period and then among the periods, so a long history is never one group.
    periods = events.groupBy(*_RULE_KEY, "period").agg(
        F.min("valid_from").alias("first_change")
    )
    later = F.lead("first_change").over(
        Window.partitionBy(*_RULE_KEY).orderBy("period")
    )
    sooner = F.lead("valid_from").over(
        Window.partitionBy(*_RULE_KEY, "period").orderBy("valid_from")
    )
    periods = periods.select(*_RULE_KEY, "period", later.alias("later"))
    ends = lookup_join(
        events.withColumn("sooner", sooner).where("listed"),
        periods,
        [*_RULE_KEY, "period"],
        match_nulls=True,
    )
    return ends.select(
        *_RULE_KEY, "valid_from", F.coalesce("sooner", "later").alias("valid_to")
    )


def filter_urls(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge the `url` of each capture by the `validity_intervals` that were open at its time `fetched_at`.

    A pattern matches its host and all subdomains, and its path and everything below, by whole labels and segments.
    Case, scheme, user, port, a final dot, query and fragment are ignored. The longest host decides, then the longest
    path, then "block" before "allow", then the latest entry, then the last list name.

    Each row gains `blocked`, and the deciding `list_name`, `rule` and `listed_since`, which are null if nothing
    matched. These replace columns of the same name. A null or empty URL matches nothing, and one of any length is
    judged. A capture without a time is judged by the entries that are still in force. Repeated rows each get the
    verdict, an empty list blocks nothing, and no rows give no rows.
    """
    intervals = store(build_validity_intervals(changes))
    host, path = _parse_host_and_path(F.col("url"))
    rows = pack_rows(captures, host=host, path=path, fetched_at=F.col("fetched_at"))
    labels = F.split("host", r"\.")
    segments = F.split("path", "/")
    most_labels, most_segments = intervals.agg(
        F.max(F.size(labels)), F.max(F.size(segments))
    ).first()

    def up_to(parts: Column, most: int | None) -> Column:
        return F.sequence(F.lit(1), F.least(F.size(parts), F.lit(most or 1)))

    hosts = F.transform(
        up_to(labels, most_labels), lambda n: F.array_join(F.slice(labels, -n, n), ".")
    )
    paths = F.transform(
        up_to(segments, most_segments),
        lambda n: F.array_join(F.slice(segments, 1, n), "/"),
    )
    # Open intervals are filed under the null period, where every capture looks too.
    periods = F.array_distinct(F.array(_time_bucket(F.col("fetched_at")), F.lit(None)))
    probes = rows.select(*_CAPTURE_KEY).where("host != ''").distinct()
    for name, values in {
        "rule_host": hosts,
        "rule_path": paths,
        "period": periods,
    }.items():
        probes = probes.withColumn(name, F.explode(values))
    covered = F.explode_outer(
        F.sequence(_time_bucket(F.col("valid_from")), _time_bucket(F.col("valid_to")))
    )
    filed = intervals.withColumnsRenamed(
        {"host": "rule_host", "path": "rule_path"}
    ).withColumn("period", covered)

    met = lookup_join(
        probes, filed, ["rule_host", "rule_path", "period"], match_nulls=True
    )
    active = met.where(
        "fetched_at IS NULL OR valid_from <= fetched_at AND (fetched_at < valid_to) IS NOT FALSE"
    )
    precedence = F.struct(
        F.length("rule_host"),
        F.length("rule_path"),
        (F.col("action") == "block").alias("blocked"),
        F.col("valid_from").alias("listed_since"),
        "list_name",
        F.concat("rule_host", "rule_path").alias("rule"),
    )
    verdicts = active.groupBy(*_CAPTURE_KEY).agg(F.max(precedence).alias("verdict"))
    judged = lookup_join(rows, verdicts, _CAPTURE_KEY, "left", match_nulls=True).select(
        "row", "verdict.*"
    )
    return unpack_rows(
        judged.fillna({"blocked": False}),
        "blocked",
        "list_name",
        "rule",
        "listed_since",
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """The `host`, and the `path` with single slashes and none at its end, both in lower case."""
    plain = F.lower(F.trim(url))
    host = F.rtrim(F.regexp_extract(plain, _URL_PATTERN, 1), F.lit("."))
    path = F.rtrim(
        F.regexp_replace(F.regexp_extract(plain, _URL_PATTERN, 2), "//+", "/"),
        F.lit("/"),
    )
    return host.alias("host"), path.alias("path")


def _time_bucket(time: Column) -> Column:
    return F.floor(F.unix_date(time.cast("date")) / PERIOD_DAYS)
