"""Recover transaction lines quarantined only for formatting errors so they can be screened."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions import fields
from cardsieve.loading.feeds import TRANSACTION_FEED
from cardsieve.loading.loads import exclude_withdrawn_files
from cardsieve.loading.validation import DUPLICATE_KEY, Feed
from cardsieve.operators.joins import lookup_join, bloom_anti_join
from cardsieve.schemas import LOAD_ORDER, TRANSACTION_KEY, TRANSACTIONS
from cardsieve.sources.warehouse import Warehouse

OUTCOMES_TABLE = "replayed_lines"


class _CommaTolerantFeed(Feed):
    """A feed that treats any extra commas in a line as part of the descriptor."""

    def split(self, lines: DataFrame) -> DataFrame:
        parts = fields.split_fields(F.col("line"), self.separator)
        descriptor_idx = self.fields.index("descriptor")
        surplus = F.greatest(F.size(parts) - len(self.fields), F.lit(0))
        columns = {
            name: F.get(parts, i + surplus if i > descriptor_idx else i)
            for i, name in enumerate(self.fields)
        }
        columns["descriptor"] = F.array_join(
            F.slice(parts, descriptor_idx + 1, surplus + 1), self.separator
        )
        return lines.withColumns(
            columns
            | {"field_count": F.size(parts) - surplus, "surplus_commas": surplus}
        )


def _derive_columns_leniently() -> dict[str, Column]:
    unquoted = F.regexp_replace("descriptor", r'(?s)\A"(.*)"\z', "$1")
    descriptor = F.when(F.col("surplus_commas") > 0, unquoted).otherwise(
        F.col("descriptor")
    )
    timestamp = F.regexp_replace(
        "transaction_datetime",
        r"\A(\d{4})-(\d\d)-(\d\d)(?= \d\d:\d\d:\d\d\z)",
        "$2$3$1",
    )
    return TRANSACTION_FEED.derive() | {
        "transaction_datetime": fields.parse_transaction_time(timestamp),
        "transaction_amount": fields.parse_amount(
            F.regexp_replace("transaction_amount", r"\A\$", "")
        ),
        "merchant_name": fields.extract_merchant_name(descriptor),
        "merchant_state": fields.extract_merchant_state(descriptor),
    }


LENIENT_FEED = _CommaTolerantFeed(
    **vars(TRANSACTION_FEED) | {"derive": _derive_columns_leniently}
)


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Reparse invalid quarantined lines, append those that now pass, and return the outcomes of all replays.

    The lenient parser accepts commas in the descriptor (which may then be quoted), a dollar sign before the amount,
    and YYYY-MM-DD HH:MM:SS timestamps. A line's `outcome` is "invalid", "known_key" or "recovered". Each line is
    replayed only once. Existing rows and the quarantine are never modified.
    """
    table = warehouse.transactions
    outcomes_table = warehouse.append_table(OUTCOMES_TABLE)
    _append_recovered(warehouse)
    lines = (
        warehouse.quarantine(TRANSACTION_FEED.name)
        .read()
        .where(F.col("reason") != DUPLICATE_KEY)
    )
    lines = lines.select(*LOAD_ORDER, "line").distinct()
    if outcomes_table.exists():
        lines = lines.join(outcomes_table.read(), [*LOAD_ORDER, "line"], "left_anti")
    checked = exclude_withdrawn_files(
        warehouse, LENIENT_FEED.check(lines)
    ).materialized()

    joined = lookup_join(
        checked.lines,
        checked.contested_keys(table.read_or_empty()),
        TRANSACTION_KEY,
        "left",
    )
    is_valid = F.isnull("reason")
    is_duplicate = F.col("winner") != F.struct(*LOAD_ORDER)
    outcome = (
        F.when(~is_valid, "invalid")
        .when(is_duplicate, "known_key")
        .otherwise("recovered")
        .alias("outcome")
    )
    values = (F.when(is_valid, F.col(name)).alias(name) for name in TRANSACTIONS.names)
    outcomes_table.append(
        joined.select(*LOAD_ORDER, "line", outcome, *values),
        f"replay-{checked.label()}",
    )
    _append_recovered(warehouse)
    return outcomes_table.read().drop("line")


def _append_recovered(warehouse: Warehouse) -> None:
    """Idempotently append the latest replay's recovered rows. This also completes an interrupted replay."""
    table = warehouse.transactions
    outcomes_table = warehouse.append_table(OUTCOMES_TABLE)
    for label in outcomes_table.labels()[-1:]:
        recovered = (
            outcomes_table.written(label)
            .where("outcome = 'recovered'")
            .select(*TRANSACTIONS.names, *LOAD_ORDER)
        )
        table.append(
            bloom_anti_join(recovered, table.read_or_empty(), TRANSACTION_KEY), label
        )
