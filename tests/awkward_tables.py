"""Generators for small random tables with a high rate of edge cases.

Values are sampled from short lists, so ties are frequent and gaps land exactly on the rule thresholds. One hot
account holds a third of the rows. All people, identifiers and malformed lines are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import account_line, debit, transaction_line

HOT_ACCOUNT = 7_000_000_001
KNOWN_ACCOUNTS = [HOT_ACCOUNT, -5, 0, 2**62, *range(8, 44)]
ACTIVE_ACCOUNTS = [*KNOWN_ACCOUNTS[:-3], 901, 902]

HOME_STATES = ["OR", "OR", "OR", "WA", "or", "ÓR", "TX", "", "OR ", " wa ", None]
MERCHANT_STATES = ["OR"] * 8 + ["WA", "wa", "WÁ", "or", "TX", "HI", "42", "H "]
MERCHANT_NUMBERS = ["007", "07", "7", "8", "9", "A1", "a1", "B ", "Ü", "", None]
MERCHANT_NAMES = [
    "ACME",
    "Acme",
    "ZP*ACME",
    'A"B\\',
    "TAB\tBED",
    "Café🛒",
    "N" * 40,
    "",
    None,
]
AMOUNTS = [
    "10.00"
] * 12 + "0.00 2.00 2.01 1.50 0.75 -5.00 25.00 60.00 100.00 99.99 1000.00".split()
LOOKALIKE_NAMES = [
    "Ada Quill",
    "Quill Ada",
    "ada  quill ",
    "Adá Quill",
    "Ada Quil",
    "AdaQuill",
    "Quill Eda",
]
NAMES = [*LOOKALIKE_NAMES, "Bo Li Wu", " ", "", None]

# The first anchor falls in New York's daylight saving gap, the hour skipped when DST starts.
ANCHOR_DAYS = [0, 0, 3, 27, 28, 30, 60, 90, 91, 120, 121, 180]
ANCHORS = [datetime(2024, 3, 10, 2) + timedelta(days=days) for days in ANCHOR_DAYS]
OFFSET_SECONDS = [0, 0, 0.5, 120, 240.5, 600, 1200, 1800.5, 3600, 3600.5, 14400, 86400]
OFFSETS = [timedelta(seconds=seconds) for seconds in OFFSET_SECONDS]

BROKEN_TRANSACTION_FIELDS = {
    "account": ["", "7O", "1.0", "9" * 19, " +008 ", "\t8", "٨"],
    "time": [
        "",
        "09142024",
        "02302024 08:00:00",
        "09142024T2:30:00",
        "09142024  23:59:59 PST",
        "09142024 24:00:00",
    ],
    "amount": [
        "",
        "$5",
        "5--",
        "1e2",
        ".75-",
        "-5",
        "+5+",
        "0.005",
        "99999999.995",
        " 12.5+ ",
    ],
    "post_date": [
        "",
        "912024",
        "13012024",
        "09152024 late",
        "2292023",
        "01010000",
        "01011500",
    ],
    "merchant": ["", "M" * 255, "M" * 256, '"7"', "7,7"],
    "descriptor": [
        "",
        "X",
        "XUS",
        "US",
        "ACME COLUMBUS",
        "A\tB ORus",
        "🛒🛒",
        "W" * 256 + " OR",
        "ACME OR US",
    ],
    "category": ["", "MISC", "2147483648", "-7"],
    "number": ["", "26a", "0001", "-1"],
}
BROKEN_ACCOUNT_FIELDS = {
    "account": ["", "x", "9" * 19, " 008"],
    "last": ["", "L" * 251, "L" * 252, '"Quill, Jr"'],
    "city": ["C" * 255, "C" * 256, "\tSalem ", "A\rB"],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return the generated rows, keyed by table name."""
    rng = random.Random(seed)
    transactions = _generate_transactions(rng)
    split_purchase = [debit(account=904, tran_number=number) for number in (1, 2, 3)]
    base_dispute = {
        "account_number": 904,
        "reported_at": ANCHORS[0],
        "outcome": "fraud",
    }
    repeated_fraud = [
        base_dispute | {"dispute_id": -number, "tran_number": number}
        for number in (1, 2, 3)
    ]
    level_shift = [
        debit(10 + number // 15, 905, tran_number=number, merchant_number=None)
        for number in range(30)
    ]
    breach_transactions, breach_disputes = _generate_breach()
    return {
        "card_transactions": transactions
        + split_purchase
        + level_shift
        + breach_transactions,
        "account_info": [_generate_account(rng, number) for number in KNOWN_ACCOUNTS],
        "transaction_feed": _feed(rng, _generate_transaction_line, lines_per_file=70),
        "account_feed": _feed(rng, _generate_account_line, lines_per_file=20),
        "disputes": _generate_disputes(rng, transactions)
        + repeated_fraud
        + breach_disputes,
        "state_codes": [
            {"state": "OR", "neighbors": ["WA", None]},
            {"state": "WA", "neighbors": ["TX"]},
            {"state": "TX", "neighbors": None},
            {"state": "HI", "neighbors": []},
        ],
    }


def _generate_breach() -> tuple[list[dict], list[dict]]:
    """Return transactions and disputes for a compromised merchant where all but one customer later report fraud."""
    accounts = range(910, 921)
    week = timedelta(days=7)
    purchases = [
        debit(account=number, tran_number=1, merchant_number="LEAK")
        for number in accounts
    ]
    frauds = [
        debit(account=number, after=week, tran_number=2, merchant_number=None)
        for number in accounts[1:]
    ]
    base_dispute = {"tran_number": 2, "reported_at": ANCHORS[3], "outcome": "fraud"}
    return purchases + frauds, [
        base_dispute | {"dispute_id": -number, "account_number": number}
        for number in accounts[1:]
    ]


def _random_account_number(dice: random.Random) -> int:
    weights = [1 / rank for rank in range(1, len(ACTIVE_ACCOUNTS))]
    return (
        HOT_ACCOUNT
        if dice.random() < 1 / 3
        else dice.choices(ACTIVE_ACCOUNTS[1:], weights)[0]
    )


def _generate_transactions(dice: random.Random) -> list[dict]:
    def make_row(account: int, **overrides) -> dict:
        event_time = dice.choice(ANCHORS) + dice.choice(OFFSETS)
        return {
            "account_number": account,
            "transaction_datetime": dice.choice([event_time] * 20 + [None]),
            "transaction_amount": Decimal(dice.choice(AMOUNTS)),
            "transaction_type": dice.choice(
                ["debit"] * 17 + ["deposit", "Debit", None]
            ),
            "post_date": dice.choice(
                [
                    event_time.date(),
                    event_time.date(),
                    event_time.date(),
                    date(2024, 12, 31),
                    None,
                ]
            ),
            "merchant_number": dice.choice(MERCHANT_NUMBERS),
            "merchant_name": dice.choice(MERCHANT_NAMES),
            "merchant_state": dice.choice(MERCHANT_STATES),
            "merchant_category": dice.choice([5411, 5411, 5812, 7, None]),
        } | overrides

    rows = [make_row(_random_account_number(dice)) for _ in range(800)]
    rows += [
        make_row(
            40,
            transaction_amount=Decimal(f"99999999.9{cent}"),
            transaction_type="debit",
        )
        for cent in "999990"
    ]
    rows += [
        make_row(903, transaction_type="deposit"),
        make_row(41, transaction_type="deposit"),
    ]
    for relocated_account in (20, 21, 22):
        rows += [
            make_row(
                relocated_account, merchant_state="hi", transaction_datetime=ANCHORS[-1]
            )
            for _ in range(12)
        ]
    recurring_bill = make_row(9, merchant_number="BILL", transaction_type="debit")
    rows += [
        recurring_bill | {"transaction_datetime": ANCHORS[0] + timedelta(days=days)}
        for days in (0, 27, 27, 60)
    ]
    tran_numbers = dice.sample(range(-3, len(rows) + 20), len(rows))
    return [
        row | {"tran_number": number}
        for row, number in zip(rows, tran_numbers, strict=True)
    ]


def _generate_account(dice: random.Random, account_number: int) -> dict:
    def random_digits() -> int:
        return dice.randrange(10, 45)

    return {
        "account_number": account_number,
        "name": dice.choice(NAMES),
        "street_address": dice.choice(
            [f"{random_digits()} Test St", f"{random_digits()}  TEST st", " ", None]
        ),
        "unit": dice.choice(["", None, "#1"]),
        "city": "Salem",
        "state": "OR" if account_number == HOT_ACCOUNT else dice.choice(HOME_STATES),
        "zip": dice.choice(
            ["9730", "97301", " 97301-0042", "9730-0042", "none", "", None]
        ),
        "dob": dice.choice(
            ["1/1/1900"] * 4
            + ["02/29/1980", "2/29/1981", "1/2/80", "1/1/0000", " 1/1/0001", "", None]
        ),
        "ssn": dice.choice(
            [
                f"000-00-00{random_digits()}",
                f"0000000{random_digits()}",
                f"{random_digits()}",
                "n/a",
                None,
            ]
        ),
        "email_address": dice.choice(
            [
                f"u{random_digits()}@mail.example",
                f" U{random_digits()}@Mail.Example",
                f"{account_number}@b@C",
                "",
                None,
            ]
        ),
        "mobile_number": dice.choice(
            [
                f"(555) 010-00{random_digits()}",
                f"55501000{random_digits()}",
                f"1{random_digits()}",
                "",
                None,
            ]
        ),
    }


def _random_invalid_fields(
    dice: random.Random, invalid_values: dict[str, list[str]]
) -> dict[str, str]:
    fields_to_corrupt = dice.sample(
        sorted(invalid_values), dice.choice([0, 0, 0, 0, 1, 1, 2])
    )
    return {field: dice.choice(invalid_values[field]) for field in fields_to_corrupt}


def _generate_transaction_line(dice: random.Random, received_at: datetime) -> str:
    event_time = received_at - timedelta(
        days=dice.choice([0, 0, 1, 7, 8, 14]), seconds=dice.choice([0, 0, 1])
    )
    fields = {
        "account": _random_account_number(dice),
        "number": dice.randrange(120),
        "amount": dice.choice([*AMOUNTS, "5000", "5000"])
        + dice.choice(["-", "-", "", "+"]),
        "time": f"{event_time:%m%d%Y %H:%M:%S}",
        "post_date": f"{event_time.month}{event_time:%d%Y}",
        "descriptor": f"ACME 12 SALEM {dice.choice(MERCHANT_STATES)}US",
    }
    return transaction_line(
        **fields | _random_invalid_fields(dice, BROKEN_TRANSACTION_FIELDS)
    )


def _generate_account_line(dice: random.Random, _received_at: datetime) -> str:
    fields = {
        "account": dice.choice([_random_account_number(dice)] * 5 + [901]),
        "state": dice.choice(HOME_STATES) or "",
        "email": dice.choice(
            ["ada@mail.example", "ada@mail.example", "Ada@mail.example", ""]
        ),
    }
    return account_line(**fields | _random_invalid_fields(dice, BROKEN_ACCOUNT_FIELDS))


def _feed(dice: random.Random, make_line, lines_per_file: int) -> list[dict]:
    """Generate feed rows with file ids that sort incorrectly as strings, tied arrivals, and blank and missing lines."""
    rows = []
    for file_id, day in (
        (2, 1),
        (9, 1),
        (10, 8),
        (11, 7),
        (12, 9),
        (100, 15),
        (101, 16),
    ):
        received_at = datetime(2024, 9, day, 3)
        line_ending = dice.choice(["", "\r"])
        for number in range(1, 2 if file_id == 12 else lines_per_file):
            line = dice.choice(
                [make_line(dice, received_at)] * 30 + ["", "  ", "\t", "header"]
            )
            if dice.random() > 0.03 and (file_id, number) != (9, 1):
                rows.append(
                    {
                        "file_id": file_id,
                        "line_number": number,
                        "received_at": received_at,
                        "line": line + line_ending,
                    }
                )
    dice.shuffle(rows)
    return rows


def _generate_disputes(dice: random.Random, transactions: list[dict]) -> list[dict]:
    """Generate disputes, including conflicting, duplicate and orphaned ones and some just outside the valid window."""
    delays = [
        timedelta(days=days, seconds=seconds)
        for days in (0, 5, 60)
        for seconds in (-1, 0, 0.5)
    ]
    unknown_charge = {
        "account_number": 42,
        "tran_number": 10**6,
        "transaction_datetime": None,
    }
    disputed = dice.sample(transactions, 40) + [
        row for row in transactions if row["transaction_amount"] == 1000
    ]
    rows = [
        {
            "dispute_id": dispute_id,
            "account_number": charge["account_number"],
            "tran_number": charge["tran_number"],
            "reported_at": (charge["transaction_datetime"] or ANCHORS[0])
            + dice.choice(delays),
            "outcome": dice.choice(["fraud"] * 5 + ["genuine", "Fraud", None]),
        }
        for dispute_id, charge in enumerate(
            [*dice.choices(disputed, k=100), unknown_charge, unknown_charge]
        )
    ]
    return rows + dice.sample(rows, 10)
