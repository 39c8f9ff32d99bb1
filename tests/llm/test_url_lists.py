"""Test the temporal URL rule join against a per-capture replay of the rule history. All hosts are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from hirestrata.llm.url_lists import apply_url_rules
from tests.compare import assert_same_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, table, with_conflicting_columns

CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"
ENTRY_SCHEMA = "pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"
ACTIONS = ["remove", "allow", "block"]


def timestamp_at_hour(hour):
    return datetime(2026, 3, 6) + timedelta(hours=hour)


def evaluate_url_rules(url, fetched_at, entries):
    host, _, path = url.removeprefix("http://").partition("/")
    labels = host.split(".")
    segments = path.split("/") if path else []
    for first_label in range(len(labels)):
        for depth in range(len(segments), -1, -1):
            pattern = "/".join([".".join(labels[first_label:]), *segments[:depth]])
            history = [
                (start, ACTIONS.index(action), end or datetime.max)
                for entry_pattern, action, start, end in entries
                if entry_pattern == pattern and start <= fetched_at
            ]
            _, action, end = max(history, default=(None, 0, None))
            if action and fetched_at < end:
                return ACTIONS[action] == "block", pattern, ACTIONS[action]
    return False, None, None


def test_matches_reference_for_long_rule_histories(spark):
    rng = random.Random(13)
    patterns = [
        host + path
        for host in ("a.example", "m.a.example", "b.example")
        for path in ("", "/x", "/x/y")
    ]
    entries = [
        (
            rng.choice(patterns),
            rng.choice(ACTIONS),
            timestamp_at_hour(start),
            rng.choice([None, timestamp_at_hour(start + rng.randint(-1, 9))]),
        )
        for start in rng.choices(range(200), k=300)
    ]
    urls = [
        f"http://{pattern}{subpath}" for pattern in patterns for subpath in ("", "/z")
    ]
    captures = [
        (url, timestamp_at_hour(rng.randint(-5, 230)))
        for url in rng.choices(urls, k=900)
    ]
    result_df = apply_url_rules(
        table(spark, captures, CAPTURE_SCHEMA), table(spark, entries, ENTRY_SCHEMA)
    )
    assert_same_rows(
        result_df,
        [(*capture, *evaluate_url_rules(*capture, entries)) for capture in captures],
    )


def test_handles_url_variants_nulls_and_conflicting_columns(spark):
    entries = [
        ("*.Bad.example", " BLOCK", None, None),
        (
            "https://bad.example/ok/",
            "allow",
            timestamp_at_hour(1),
            timestamp_at_hour(2),
        ),
    ]
    entries += [
        (None, "block", None, None),
        ("", "block", None, None),
        ("good.example", None, None, None),
    ]
    cases = [
        ("HTTPS://user:pw@WWW.BAD.example.:8080/?q#f", timestamp_at_hour(0), True),
        ("bad.example:80", timestamp_at_hour(0), True),
        (
            "http://" + "x." * 20_000 + "bad.example" + "/y" * 20_000,
            timestamp_at_hour(0),
            True,
        ),
        ("http://notbad.example/bad.example", timestamp_at_hour(0), False),
        ("http://bad.example@good.example/", timestamp_at_hour(0), False),
        ("http://bad.example//ok/page?x=1", timestamp_at_hour(1), False),
        ("http://bad.example/ok", timestamp_at_hour(2), True),
        ("http://bad.example/okay", timestamp_at_hour(1), True),
        ("http://bad.example/OK", timestamp_at_hour(1), True),
        ("http://bad.example/", None, False),
        (None, timestamp_at_hour(0), False),
        ("", timestamp_at_hour(0), False),
    ] * 2
    captures_df = with_conflicting_columns(
        table(spark, cases, f"{CAPTURE_SCHEMA}, rule boolean")
    )
    result_df = apply_url_rules(
        captures_df, with_conflicting_columns(table(spark, entries, ENTRY_SCHEMA))
    )
    assert result_df.columns == [
        "url",
        "fetched_at",
        *CONFLICTING_COLUMNS,
        "blocked",
        "rule",
        "action",
    ]
    assert_same_rows(result_df.select("url", "fetched_at", "blocked"), cases)


def test_handles_empty_rules_and_empty_captures(spark):
    capture = ("http://a.example", timestamp_at_hour(0))
    entry = ("a.example", "block", None, None)
    result_df = apply_url_rules(
        table(spark, [capture], CAPTURE_SCHEMA), table(spark, [], ENTRY_SCHEMA)
    )
    assert_same_rows(result_df, [(*capture, False, None, None)])
    assert apply_url_rules(
        table(spark, [], CAPTURE_SCHEMA), table(spark, [entry], ENTRY_SCHEMA)
    ).isEmpty()
