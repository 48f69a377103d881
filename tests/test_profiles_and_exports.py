"""Tests for master data and the masked export, using synthetic merchants and account holders."""

from datetime import date
from hashlib import sha256

from cardsieve import schemas
from cardsieve.profiles.brands import resolve_brands
from cardsieve.profiles.holders import standardize_details
from cardsieve.profiles.queries import merchant_brand_resolution
from cardsieve.reference_sql import expand_includes
from cardsieve.review.exports import export_masked_alerts, masked_alerts
from cardsieve.rules.screening import screen
from tests.comparison import sql_rows
from tests.support import accounts, debit, create_df, transactions, values


def test_name_variants_resolve_to_one_brand_without_false_matches(spark):
    names_by_merchant = {
        "1": ["ACMEFUEL"] * 5 + ["ACMEF", "ACMEF", "Acmefuel"],
        "2": ["ZP*ÁCMEFUEL"],
        "3": ["ACMEF"],
        "4": ["ACME", "ACME'S"],
        "5": ["BIG"] * 9,
        "6": ["BIG"] * 9,
        "7": ["BP"],
        "8": ["BP#12"],
        "9": [None],
        "b": ["SQ"] * 9,
        "": ["NOBODY"],
    }
    descriptors = [
        ("5", "BIG BOX 12 SALEM ORUS"),
        ("6", "BIG APPLE BAGELS BEND OR"),
        ("b", "SQ *JOES CAFE BEND OR"),
    ] * 2
    descriptors += [("a", 'PAY*"ACMEFUEL"/ORDERS.EXAMPLE 7 BEND 100-555-0142')]
    history = [
        debit(merchant_number=merchant_number, merchant_name=name)
        for merchant_number, names in names_by_merchant.items()
        for name in names
    ]
    history.append(
        debit(merchant_number="c", merchant_name="ACMEFUEL", merchant_category=7011)
    )
    brands_df = resolve_brands(
        transactions(spark, history),
        create_df(spark, "merchant_number string, descriptor string", descriptors),
    )
    assert values(
        brands_df, "merchant_number", "brand_id", "brand_name", "brand_size"
    ) == [
        ("1", "1", "ACMEFUEL", 4),
        ("2", "1", "ACMEFUEL", 4),
        ("3", "1", "ACMEFUEL", 4),
        ("4", "4", "ACME", 1),
        ("5", "5", "BIG BOX", 1),
        ("6", "6", "BIG APPLE BAGELS", 1),
        ("7", "7", "BP", 2),
        ("8", "7", "BP", 2),
        ("9", "9", None, 1),
        ("a", "1", "ACMEFUEL", 4),
        ("b", "b", "JOES CAFE", 1),
        ("c", "c", "ACMEFUEL", 1),
    ]


def test_name_shared_across_many_categories_is_treated_as_terminal_code(spark):
    history = [
        debit(
            merchant_number=str(n), merchant_name="TERMINAL", merchant_category=n // 2
        )
        for n in range(10)
    ]
    brands_df = resolve_brands(
        transactions(spark, history),
        create_df(spark, "merchant_number string, descriptor string", []),
    )
    assert values(brands_df, "brand_size") == [1] * 10


def test_resolve_brands_strips_multiword_cities_and_preserves_embedded_digits(spark):
    expected = {
        "STARCAFE NEW YORK NY": "STARCAFE",
        "STARCAFE SAN JOSE CA": "STARCAFE",
        "STARCAFE SALEM OR": "STARCAFE",
        "B2B PAPER SALT LAKE CITY UT": "B2B PAPER",
        "A/C REPAIR SALT LAKE CITY UTUS": "AC REPAIR",
        "7-ELEVEN #1234 FORT WORTH TX": "7ELEVEN",
    }
    descriptors_df = create_df(
        spark,
        "merchant_number string, descriptor string",
        [(descriptor, descriptor) for descriptor in expected],
    )
    brands_df = resolve_brands(transactions(spark, []), descriptors_df)
    assert dict(values(brands_df, "merchant_number", "brand_name")) == expected


def test_established_merchants_keep_alphabetic_canonical_name_as_brand(
    spark, sample_dir
):
    query = "SELECT merchant_number, merchant_name FROM {{merchant_directory}} WHERE transaction_count >= 10"
    names = dict(sql_rows(sample_dir, expand_includes(query)))
    alphabetic_names = {
        merchant_number: name
        for merchant_number, name in names.items()
        if name.isascii() and name.isalpha()
    }
    brands = dict(
        values(
            merchant_brand_resolution(spark, sample_dir),
            "merchant_number",
            "brand_name",
        )
    )
    assert (
        sum(
            brands[merchant_number] == name
            for merchant_number, name in alphabetic_names.items()
        )
        >= 0.99 * len(alphabetic_names)
        > 100
    )


def test_holder_details_are_standardized_or_counted_as_invalid(spark):
    columns = ["state", "zip", "dob", "email_address", "mobile_number"]
    raw_details = [
        (" or ", "9730", "2/29/1980", " Ada@Mail.Example", "(555) 010-0000"),
        ("ÓR", "9730-0042", "2/29/81", "a@b@c", "1 555 010 0000"),
        (None, "97301-0042", " ", "", None),
    ]
    holders_df = accounts(
        spark,
        *(
            {"account_number": n} | dict(zip(columns, row, strict=True))
            for n, row in enumerate(raw_details)
        ),
    )
    assert values(
        standardize_details(
            holders_df, create_df(spark, schemas.STATES, [("OR", None)])
        )
    ) == [
        (0, "OR", "09730", date(1980, 2, 29), "ada@mail.example", "5550100000", 0),
        (1, None, None, None, None, None, 5),
        (2, None, "97301", None, None, None, 0),
    ]


def test_export_masks_pii_and_does_not_leak_secret_in_query_plan(
    spark, tmp_path, capsys
):
    # The secret and the identifiers are dummy test values.
    secret = "open-sesame"
    holders_df = accounts(
        spark,
        {
            "account_number": 1,
            "ssn": "000-00-1234",
            "email_address": "a@b@Mail.Example",
        },
    )
    screened = screen(transactions(spark, [debit(merchant_state="WA")]), holders_df)
    expected_token = sha256(f"{secret}:1".encode()).hexdigest()
    assert values(
        export_masked_alerts(screened, holders_df, secret, str(tmp_path))
    ) == [
        (
            "location",
            expected_token,
            1,
            "***-**-1234",
            "mail.example",
            date(2024, 3, 10),
            10,
            "WA",
        )
    ]
    assert (tmp_path / "rule=location").is_dir()
    masked_alerts(screened, holders_df, secret).explain(extended=True)
    assert secret not in capsys.readouterr().out
