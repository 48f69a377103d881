"""Change history of holder details, built from the stored row and later feed deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.text import collate_case_accent_insensitive
from cardsieve.operators.keys import last_per_key
from cardsieve.operators.ordered import (
    OrderedGroups,
    lead_struct,
    lag_struct,
    running_count,
)
from cardsieve.schemas import ACCOUNT_KEY, LOAD_ORDER
from cardsieve.sources.scratch import materialize

CONTACT_COLUMNS = ["email_address", "mobile_number"]


def state_history(accounts: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of home states as contiguous [`valid_from`, `valid_to`) periods; null is unbounded.

    Case and accent changes do not start a new period. For lines with the same arrival time, the last one is kept.
    """
    lines = valid_lines.select(
        *ACCOUNT_KEY, *LOAD_ORDER, "state", F.col("received_at").alias("valid_from")
    )
    updates = last_per_key(lines, [*ACCOUNT_KEY, "valid_from"], LOAD_ORDER).drop(
        *LOAD_ORDER
    )
    versions = updates.unionByName(
        accounts.select(*ACCOUNT_KEY, "state"), allowMissingColumns=True
    )
    state, previous_state = (
        collate_case_accent_insensitive(F.col(name))
        for name in ("state", "before.state")
    )
    periods = (
        OrderedGroups.of(materialize(versions), ACCOUNT_KEY, ["valid_from"])
        .add(before=lag_struct("state"))
        .where(F.isnull("before") | ~state.eqNullSafe(previous_state))
        .add(period_no=running_count(), after=lead_struct("valid_from"))
    )
    return periods.rows.select(
        *ACCOUNT_KEY,
        F.col("period_no").cast("int"),
        "state",
        "valid_from",
        F.col("after.valid_from").alias("valid_to")
    )


def find_contact_changes(accounts: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Return the distinct arrival times (`changed_at`) of lines that changed an account's email or phone number."""
    # Feeds cannot represent null, so treat a stored null as equal to an empty string in the feed.
    stored_contacts = accounts.select(*ACCOUNT_KEY, *CONTACT_COLUMNS).fillna(
        "", CONTACT_COLUMNS
    )
    updates = valid_lines.select(
        *ACCOUNT_KEY, *CONTACT_COLUMNS, *LOAD_ORDER, "received_at"
    )
    versions = materialize(
        updates.unionByName(stored_contacts, allowMissingColumns=True)
    )
    return (
        OrderedGroups.of(versions, ACCOUNT_KEY, LOAD_ORDER)
        .add(before=lag_struct(*CONTACT_COLUMNS))
        .rows.where(F.col("before") != F.struct(*CONTACT_COLUMNS))
        .select(*ACCOUNT_KEY, F.col("received_at").alias("changed_at"))
        .distinct()
    )
