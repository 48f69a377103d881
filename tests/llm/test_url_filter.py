"""Tests for point-in-time URL filtering against handwritten cases and a change log replay."""

import random
from collections import Counter
from datetime import datetime, timedelta

from cardsieve.llm.url_filter import filter_urls, build_validity_intervals
from tests.llm.corpora import count_rows_by, with_conflicting_columns
from tests.support import create_df

CHANGES_SCHEMA = "list_name string, pattern string, action string, changed_at timestamp_ntz, listed boolean"


def day(day_offset: float | None) -> datetime | None:
    return None if day_offset is None else datetime(2024, 1, 1) + timedelta(day_offset)


def make_change_row(
    pattern, day_offset, listed=True, action="block", list_name="spam"
) -> tuple:
    return list_name, pattern, action, day(day_offset), listed


def assert_verdicts(spark, changes: list[tuple], cases: list[tuple]) -> None:
    captures_df = create_df(
        spark,
        "url string, fetched_at timestamp_ntz",
        [(url, day(fetch_day)) for url, fetch_day, _ in cases],
    )
    result_df = filter_urls(
        with_conflicting_columns(captures_df),
        with_conflicting_columns(create_df(spark, CHANGES_SCHEMA, changes)),
    )
    expected = Counter(
        (url, day(fetch_day), blocked, "mine") for url, fetch_day, blocked in cases
    )
    assert count_rows_by(result_df, "url", "fetched_at", "blocked", "host") == expected


def test_builds_validity_intervals_from_change_log(spark):
    history = [
        (0, False),
        (1, True),
        (1, True),
        (2, False),
        (50, True),
        (50, False),
        (400, False),
        (401, True),
    ]
    invalid_rows = [
        make_change_row(None, 1),
        make_change_row("b.test", None),
        make_change_row("b.test", 1, None),
        make_change_row("b.test", 1, action=None),
    ]
    changes_df = create_df(
        spark,
        CHANGES_SCHEMA,
        [make_change_row("a.test", *event, list_name=None) for event in history]
        + invalid_rows,
    )
    expected = [(day(1), day(2)), (day(50), day(400)), (day(401), None)]
    assert count_rows_by(
        build_validity_intervals(changes_df), "valid_from", "valid_to"
    ) == Counter(expected)


def test_validity_interval_includes_start_and_excludes_end(spark):
    changes = [
        make_change_row("a.test", 10),
        make_change_row("a.test", 200, False),
        make_change_row("b.test", 300),
    ]
    cases = [
        ("a.test", fetch_day, 10 <= fetch_day < 200)
        for fetch_day in (9.9, 10, 100, 199.9, 200)
    ]
    assert_verdicts(
        spark, changes, [*cases, ("a.test", None, False), ("b.test", None, True)]
    )


def test_patterns_match_whole_host_labels_and_path_segments_in_edge_case_urls(spark):
    changes = [
        make_change_row("Bad.test", 0),
        make_change_row("https://ok.test/ads/", 0),
        make_change_row("[::1]", 0),
    ]
    # The username and password are dummy credentials.
    blocked_urls = [
        "HTTP://me:pw@WWW.bad.test.:8080?q",
        "//bad.test",
        "ok.test//ads#top",
        "http://[::1]:80/",
    ]
    blocked_urls += [
        "http://" + "x." * 5000 + "ok.test/ads" + "/y" * 50_000,
        "bad.test",
        "bad.test",
    ]
    allowed_urls = [
        None,
        "",
        "::",
        "notbad.test",
        "bad.test.example",
        "bad.test@ok.test",
        "ok.test/adsl",
        "ok.test/?u=/ads",
    ]
    assert_verdicts(
        spark,
        changes,
        [(url, 1, url in blocked_urls) for url in blocked_urls + allowed_urls],
    )


def test_most_specific_active_rule_takes_precedence(spark):
    rng = random.Random(0)
    patterns_by_specificity = ["a.test", "a.test/p", "w.a.test", "w.a.test/p"]
    rules = [
        (pattern, action)
        for pattern in patterns_by_specificity
        for action in ("allow", "block")
    ]
    change_log = sorted(
        (rng.randrange(500), rng.random() < 0.4, *rng.choice(rules)) for _ in range(150)
    )
    cases = []
    for _ in range(400):
        url, fetch_day = rng.choice(patterns_by_specificity), rng.randrange(520)
        state = {
            (pattern, action): listed
            for change_day, listed, pattern, action in change_log
            if change_day <= fetch_day
        }
        actions = [
            action
            for pattern, action in rules
            if pattern in url and state.get((pattern, action))
        ]
        cases.append((url, fetch_day, actions[-1:] == ["block"]))
    assert_verdicts(
        spark,
        [
            make_change_row(pattern, change_day, listed, action)
            for change_day, listed, pattern, action in change_log
        ],
        cases,
    )


def test_handles_empty_tables(spark):
    assert_verdicts(spark, [], [("a.test", 1, False)])
    assert_verdicts(spark, [make_change_row("a.test", 0)], [])
