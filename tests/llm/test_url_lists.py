"""Test the URL rule join against a per-capture replay of the change log. All hosts and entries are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from spokehouse.llm.url_lists import ACTIONS, apply_url_rules, build_validity_intervals
from tests.builders import make_df
from tests.support import collect_sorted_tuples

CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"
ENTRY_SCHEMA = "pattern string, changed_at timestamp_ntz, action string"
RESULT_COLUMNS = ("url", "fetched_at", "blocked", "list_pattern", "listed_since")


def hour(offset: int) -> datetime:
    return datetime(2025, 3, 8) + timedelta(hours=offset)


def replay_list_changes(entries: list[tuple], url: str, fetched_at: datetime) -> tuple:
    parts, latest_rules = urlsplit(url), {}
    for pattern, changed_at, action in sorted(
        entries, key=lambda entry: (entry[1], ACTIONS.index(entry[2]))
    ):
        domain, _, path = pattern.partition("/")
        matches_url = f".{parts.hostname}".endswith(f".{domain}") and (
            not path or f"{parts.path}/".startswith(f"/{path}/")
        )
        if matches_url and changed_at <= fetched_at:
            latest_rules[len(domain), len(path)] = action, pattern, changed_at
    active_rules = [
        rule for _, rule in sorted(latest_rules.items()) if rule[0] != "remove"
    ]
    action, pattern, listed_since = (
        active_rules[-1] if active_rules else (None, None, None)
    )
    return url, fetched_at, action == "block", pattern, listed_since


def test_builds_validity_intervals_from_change_log(spark):
    entries = [
        ("A.test.", 1, "block"),
        ("a.test", 1, "remove"),
        ("http://a.test/", 5, " Allow"),
    ]
    entries += [
        ("a.test", 5, "allow"),
        ("a.test", 99, "remove"),
        ("a.test", 200, "block"),
    ]
    entries += [("b.test", 3, "remove"), ("a.test", 7, "pause")]
    rows = [(pattern, hour(offset), action) for pattern, offset, action in entries]
    rows += [(None, hour(1), "block"), ("/path", hour(1), "block")]
    rows += [("a.test", None, "block"), ("a.test", hour(2), None)]
    assert collect_sorted_tuples(
        build_validity_intervals(make_df(spark, rows, ENTRY_SCHEMA)),
        "valid_from",
        "valid_to",
        "pattern",
        "action",
    ) == [
        (hour(1), hour(5), "a.test", "block"),
        (hour(5), hour(99), "a.test", "allow"),
        (hour(200), None, "a.test", "block"),
    ]


def test_applies_most_specific_rule_as_of_fetch_time(cluster):
    rng = random.Random(1)
    hosts = ["a.test"] * 3 + ["www.a.test", "x.www.a.test", "ba.test", "b.test"]
    paths = ["", "", "/news", "/news/old", "/newsroom", "/News"]

    def generate_url() -> str:
        return rng.choice(hosts) + rng.choice(paths)

    entries = [
        (generate_url(), hour(rng.randrange(20, 150, 5)), rng.choice(ACTIONS))
        for _ in range(120)
    ]
    captures = [
        (f"https://{generate_url()}{rng.choice(['', '/1'])}", hour(rng.randrange(300)))
        for _ in range(900)
    ]
    conflicting_columns = {
        name: F.lit("clash")
        for name in ("pattern", "day", "action", "entry", "blocked", "listed_since")
    }
    result_df = apply_url_rules(
        make_df(cluster, captures, CAPTURE_SCHEMA).withColumns(conflicting_columns),
        make_df(cluster, entries, ENTRY_SCHEMA),
    )
    actual = collect_sorted_tuples(
        result_df.where("pattern = 'clash' and entry = 'clash'"), *RESULT_COLUMNS
    )
    assert Counter(actual) == Counter(
        replay_list_changes(entries, *capture) for capture in captures
    )


def test_normalizes_urls_before_matching(spark):
    blocked = [
        "HTTP://someone@WWW.A.TEST.:8080?x",
        "a.test:80/x",
        " //a.test#f",
        "http://[::1]:1/",
    ]
    blocked += [
        "ftp://b.test//p//q",
        "http://" + "x." * 50_000 + "a.test/" + "y/" * 50_000,
    ]
    allowed = [None, "", "no url", "http://a.test.org/", "http://a.test@c.test/"]
    allowed += ["http://c.test/?to=//a.test", "b.test?/p"]
    captures_df = make_df(
        spark,
        [*((url, hour(1)) for url in blocked + allowed), ("a.test", None)],
        CAPTURE_SCHEMA,
    )
    entries_df = make_df(
        spark,
        [(pattern, hour(1), "block") for pattern in ("a.test", "[::1]", "b.test/p")],
        ENTRY_SCHEMA,
    )
    expected = dict.fromkeys(blocked, True) | dict.fromkeys([*allowed, "a.test"], False)
    assert (
        dict(
            collect_sorted_tuples(
                apply_url_rules(captures_df, entries_df), "url", "blocked"
            )
        )
        == expected
    )


def test_handles_empty_captures_or_entries(spark):
    captures_df = make_df(spark, [("a.test", hour(1))], CAPTURE_SCHEMA)
    entries_df = make_df(spark, [("a.test", hour(0), "block")], ENTRY_SCHEMA)
    assert apply_url_rules(captures_df.limit(0), entries_df).collect() == []
    assert collect_sorted_tuples(
        apply_url_rules(captures_df, entries_df.limit(0)), *RESULT_COLUMNS
    ) == [("a.test", hour(1), False, None, None)]
