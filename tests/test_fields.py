"""Tests for the field parsers on synthetic valid and malformed values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from cardsieve.functions import fields
from tests.support import create_df

CASES = {
    "clean": (
        fields.clean_field,
        {"  a  b \r": "a  b", "\ta": "\ta", "\r \r": "", "a\rb": "a\rb"},
    ),
    "split": (
        fields.split_fields,
        {
            "a,,b,": ["a", "", "b", ""],
            '"a,b"': ['"a', 'b"'],
            "a\\,b": ["a\\", "b"],
            "": [""],
        },
    ),
    "split on a bar": (
        lambda line: fields.split_fields(line, "|"),
        {"a|b,c": ["a", "b,c"]},
    ),
    "time": (
        fields.parse_transaction_time,
        {
            "05172023 08:04:09": datetime(2023, 5, 17, 8, 4, 9),
            "05172023  08:04:09 ignored": datetime(2023, 5, 17, 8, 4, 9),
            "05172023🛒8:04:09": datetime(2023, 5, 17, 8, 4, 9),
            "03122023 2:30:00": datetime(2023, 3, 12, 2, 30),
            "05172023": None,
            "05172023 08:04": None,
            "05172023 08:04:09Z": None,
            "05172023 24:00:00": None,
            "05172023 08:04:60": None,
            "02302023 08:04:09": None,
            "01010000 08:04:09": None,
            "2023-05-17 08:04:09": None,
        },
    ),
    "post date": (
        fields.parse_post_date,
        {
            "5182023": date(2023, 5, 18),
            "11022023": date(2023, 11, 2),
            "11022023 ignored": date(2023, 11, 2),
            "2292024": date(2024, 2, 29),
            "2292023": None,
            "512023": None,
            "": None,
        },
    ),
    "amount": (
        fields.parse_amount,
        {
            "12.50-": Decimal("12.50"),
            "12.5+": Decimal("12.50"),
            "12": Decimal(12),
            "-5": Decimal(-5),
            ".755-": Decimal("0.76"),
            "-.005": Decimal("-0.01"),
            "99999999.994": Decimal("99999999.99"),
            "0" * 50 + "1": Decimal(1),
            "99999999.995": None,
            "9" * 50: None,
            "12--": None,
            "1e2": None,
            "\t5": None,
            "-": None,
            "": None,
        },
    ),
    "type": (
        fields.parse_transaction_type,
        {"1+": "deposit", "1-": "debit", "1": "debit", "+1": "debit"},
    ),
    "state": (
        fields.extract_merchant_state,
        {
            "ACME 12 SALEM ORUS": "OR",
            "ACME 12 SALEM OR": "OR",
            "ACME COLUMBUS": "MB",
            "ACME ORus": "us",
            "ACME OH US": "H ",
            "ORUS": "OR",
            "XUS": None,
            "US": None,
            "X": None,
        },
    ),
    "name": (
        fields.extract_merchant_name,
        {"BIG BOX OR": "BIG", "ACME\t\tSALEM OR": "ACME\t\tSALEM", "ACMEOR": "ACMEOR"},
    ),
    "int": (
        lambda field: fields.cast_field(field, IntegerType()),
        {
            "+007": 7,
            "-2147483648": -(2**31),
            "2147483648": None,
            "1.0": None,
            "\t1": None,
            "٧": None,
            "": None,
        },
    ),
    "bigint": (
        lambda field: fields.cast_field(field, LongType()),
        {str(2**63 - 1): 2**63 - 1, str(2**63): None},
    ),
    "holder": (
        lambda last_name: fields.compose_holder_name(last_name, F.lit("Ada")),
        {"Quill": "Ada Quill", "": "Ada "},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_parser_returns_expected_values(spark, case):
    parse, expected = CASES[case]
    parsed_df = create_df(
        spark, "field string", [(field,) for field in expected]
    ).select("field", parse(F.col("field")))
    assert dict(parsed_df.collect()) == expected
