"""Parsing and standardization of holder details, which are loaded as raw strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.text import extract_digits, null_unless_matches
from cardsieve.operators.joins import lookup_join
from cardsieve.schemas import ACCOUNT_KEY

# Maps each standardized column to its raw source column.
SOURCE_COLUMNS = {
    "state_code": "state",
    "zip5": "zip",
    "birth_date": "dob",
    "email": "email_address",
    "mobile": "mobile_number",
}


def standardize_details(accounts: DataFrame, states: DataFrame) -> DataFrame:
    """Standardize state, ZIP code, birth date, email and phone, and count the non-blank values that are invalid."""
    trimmed = accounts.select(
        *ACCOUNT_KEY,
        *(F.trim(source).alias(source) for source in SOURCE_COLUMNS.values())
    )
    state_codes = states.select("state", F.col("state").alias("state_code"))
    standardized = lookup_join(
        trimmed.withColumn("state", F.upper("state")), state_codes, ["state"], "left"
    ).withColumns(
        {
            "zip5": F.lpad(
                null_unless_matches(F.col("zip"), r"\d{4}|\d{5}(?:-\d{4})?"), 5, "0"
            ),
            "birth_date": _parse_birth_date(F.col("dob")),
            "email": null_unless_matches(F.lower("email_address"), "[^ @]+@[^ @]+"),
            "mobile": null_unless_matches(
                extract_digits(F.col("mobile_number")), r"\d{10}"
            ),
        }
    )
    invalid_flags = (
        F.when((F.col(source) != "") & F.isnull(target), 1).otherwise(0)
        for target, source in SOURCE_COLUMNS.items()
    )
    return standardized.select(
        *ACCOUNT_KEY, *SOURCE_COLUMNS, sum(invalid_flags).alias("bad_fields")
    )


def _parse_birth_date(text: Column) -> Column:
    mdy_pattern = r"(\d\d?)/(\d\d?)/(?!0000)(\d{4})"
    return F.regexp_replace(
        null_unless_matches(text, mdy_pattern), mdy_pattern, "$3-$1-$2"
    ).try_cast("date")
