"""Tests for effective-dated URL blocklists and allowlists. All hosts and entries are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from foliolake.llm.url_lists import ACTIONS, classify_captures, validity_intervals
from foliolake.operators import timeline
from tests.builders import at, make_df, values
from tests.llm.texts import with_clashing_columns

ENTRY_SCHEMA = {
    "list_name": "string",
    "pattern": "string",
    "action": "string",
    "effective_at": "timestamp",
    "expires_at": "timestamp",
}
CAPTURE_SCHEMA = {"number": "int", "url": "string", "fetched_at": "timestamp"}


def entry(pattern, action="block", effective=None, expires=None, list_name="main"):
    return (
        list_name,
        pattern,
        action,
        effective and at(effective),
        expires and at(expires),
    )


def collect_verdicts(spark, entries, captures):
    rows = [
        (index, url, fetch_day and at(fetch_day))
        for index, (url, fetch_day) in enumerate(captures)
    ]
    classified_df = classify_captures(
        make_df(spark, CAPTURE_SCHEMA, rows), make_df(spark, ENTRY_SCHEMA, entries)
    )
    return [verdict for _, verdict in values(classified_df, "number", "verdict")]


def test_validity_intervals_end_at_next_entry_or_expiry(foreign_spark):
    entries = [
        entry("A.example"),
        entry("a.example", "remove", 3),
        entry("https://a.example/", "block", 5, 7),
        entry("a.example", "block", 5, 8),
        entry("a.example", "allow", 5),
        entry("a.example", "allow", 9),
        entry("a.example", "block", 4, 2, "other"),
        entry("a.example", "ignore", 6),
        entry(None),
        entry("a.example", None, 6),
    ]
    intervals_df = validity_intervals(make_df(foreign_spark, ENTRY_SCHEMA, entries * 2))
    assert values(intervals_df, "valid_from", "valid_to", "action") == [
        (None, at(3), "block"),
        (at(5), at(8), "block"),
        (at(9), None, "allow"),
    ]


def test_captures_match_entries_active_at_fetch_time(spark):
    history = [("block", 2), ("remove", 4), ("block", 6)]
    captures = [("http://a.example/", fetch_day) for fetch_day in (1, 2, 3, 4, 6, None)]
    actual = collect_verdicts(
        spark, [entry("a.example", *change) for change in history], captures
    )
    assert actual == ["unlisted", "block", "block", "unlisted", "block", "block"]


def test_patterns_match_whole_labels_and_segments_and_most_specific_wins(spark):
    entries = [
        entry("bad.example"),
        entry("bad.example/ok", "allow"),
        entry("2.3"),
        entry("[::1]"),
    ]
    cases = {
        "HTTPS://user:pw@WWW.Bad.Example.:8080/x?y#z": "block",
        " bad.example ": "block",
        "http://bad.example//ok/page?x=1": "allow",
        "http://bad.example/okay": "block",
        "http://bad.example?/ok": "block",
        "http://notbad.example/bad.example": "unlisted",
        "http://bad.example@good.example/": "unlisted",
        "http://192.0.2.3/": "unlisted",
        "http://[::1]:80/": "block",
        "http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000: "block",
        "http:///path": "invalid",
        "not a url": "invalid",
        "": "invalid",
        None: "invalid",
    }
    assert collect_verdicts(spark, entries, [(url, 1) for url in cases]) == list(
        cases.values()
    )


@pytest.mark.parametrize("rows_per_piece", [timeline.ROWS_PER_PIECE, 8])
def test_random_histories_match_reference_implementation(
    foreign_spark, monkeypatch, rows_per_piece
):
    monkeypatch.setattr(timeline, "ROWS_PER_PIECE", rows_per_piece)
    rng = random.Random(4)
    patterns = ["a.example", "a.example/x", "w.a.example", "w.a.example/x"]
    entries = {
        (rng.choice("LM"), rng.choice([patterns[0], *patterns]), day): (
            rng.choice(ACTIONS),
            rng.choice([None, day + 3]),
        )
        for day in rng.choices(range(1, 90), k=90)
    }

    def compute_expected_verdict(url, day):
        host, _, path = url.partition("/")
        latest = {key[:2]: entries[key] for key in sorted(entries) if key[2] <= day}
        active = [
            (patterns.index(pattern), action == "block", action)
            for (_, pattern), (action, expires) in latest.items()
            if action != "remove" and (expires is None or day < expires)
            if host.endswith(pattern.split("/")[0])
            and pattern.partition("/")[2] in ("", path)
        ]
        return max(active, default=["unlisted"])[-1]

    rows = [
        entry(key[1], action, key[2], expires, key[0])
        for key, (action, expires) in entries.items()
    ]
    captures = [(url, day) for url in [*patterns, "b.example"] for day in range(1, 99)]
    assert collect_verdicts(foreign_spark, rows, captures) == [
        compute_expected_verdict(*capture) for capture in captures
    ]


def test_handles_duplicates_clashing_columns_and_empty_inputs(spark):
    captures_df = with_clashing_columns(
        make_df(spark, CAPTURE_SCHEMA, [(1, "a.example", at(1))] * 2)
    )
    captures_df = captures_df.withColumns(
        dict.fromkeys(["pattern", "_url", "verdict"], lit("mine"))
    )
    entries_df = make_df(spark, ENTRY_SCHEMA, [entry("a.example", list_name=None)])
    classified_df = classify_captures(captures_df, entries_df)
    assert values(classified_df, "pattern", "verdict") == [("mine", "block")] * 2
    assert (
        values(classify_captures(captures_df, entries_df.limit(0)), "verdict")
        == ["unlisted"] * 2
    )
    assert classify_captures(captures_df.limit(0), entries_df).isEmpty()
