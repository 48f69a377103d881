"""Field parsers for the raw feeds. Malformed fields return null instead of raising an error."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from cardsieve.functions.text import null_unless_matches
from cardsieve.schemas import AMOUNT

# Field formats used by the source systems.
PADDING = " \r\n"
INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
MMDDYYYY_PATTERN = r"\d{4}(?!0000)\d{4}"
TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d"
COUNTRY_SUFFIX = "US"


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a line into fields, keeping empty ones. Quotes and backslashes are treated as literal characters."""
    return F.split(line, re.escape(separator), -1)


def clean_field(field: Column) -> Column:
    """Trim leading and trailing spaces and line endings, preserving tabs and inner spaces."""
    # Trimming a set of characters is several times slower than trimming spaces, and few fields need it.
    has_line_ending = field.contains("\r") | field.contains("\n")
    return F.when(has_line_ending, F.btrim(field, F.lit(PADDING))).otherwise(
        F.trim(field)
    )


def cast_field(field: Column, data_type: DataType) -> Column:
    """Cast a cleaned field to `data_type`. Numbers must use plain notation and fit the type."""
    if isinstance(data_type, IntegralType):
        field = null_unless_matches(field, INTEGER_PATTERN)
    elif isinstance(data_type, DecimalType):
        field = null_unless_matches(field, DECIMAL_PATTERN)
    return field.try_cast(data_type)


def parse_transaction_time(field: Column) -> Column:
    """Parse a timestamp: MMDDYYYY, any one separator character, then a time within the next nine characters."""
    time_str = null_unless_matches(clean_field(F.substring(field, 10, 9)), TIME_PATTERN)
    return F.concat(_parse_iso_date(field), F.lit(" "), time_str).try_cast(
        "timestamp_ntz"
    )


def parse_post_date(field: Column) -> Column:
    """Parse an MMDDYYYY date, restoring the missing leading zero of seven-character values."""
    return _parse_iso_date(
        F.when(F.length(field) == 7, F.concat(F.lit("0"), field)).otherwise(field)
    ).try_cast("date")


def parse_amount(field: Column) -> Column:
    """Parse an amount. An optional trailing sign indicates the transaction type and never negates the value."""
    return cast_field(F.regexp_replace(field, r"[+-]\z", ""), AMOUNT)


def parse_transaction_type(field: Column) -> Column:
    """Classify an amount as a deposit if it ends in a plus sign, otherwise as a debit."""
    return F.when(field.endswith("+"), "deposit").otherwise("debit")


def extract_merchant_state(descriptor: Column) -> Column:
    """Extract a descriptor's last two characters, excluding any country suffix. The state code is not validated."""
    offset_from_end = F.when(
        descriptor.endswith(COUNTRY_SUFFIX), 2 + len(COUNTRY_SUFFIX)
    ).otherwise(2)
    return F.when(
        F.length(descriptor) >= offset_from_end,
        F.substring(descriptor, -offset_from_end, 2),
    )


def extract_merchant_name(descriptor: Column) -> Column:
    """Extract the part of a descriptor before the first space."""
    return F.substring_index(descriptor, " ", 1)


def compose_holder_name(last_name: Column, first_name: Column) -> Column:
    """Join first and last name with a space, using them as received even if they are empty or look swapped."""
    return F.concat(first_name, F.lit(" "), last_name)


def _parse_iso_date(text: Column) -> Column:
    """Reformat the leading MMDDYYYY date in `text` as YYYY-MM-DD."""
    year = F.when(text.rlike(rf"\A{MMDDYYYY_PATTERN}"), F.substring(text, 5, 4))
    return F.concat(
        year, F.lit("-"), F.substring(text, 1, 2), F.lit("-"), F.substring(text, 3, 2)
    )
