"""Test URL classification against a replay of the list as of each fetch. All data is synthetic."""

import random
import re
from datetime import UTC, datetime, timedelta

from bookvalue.llm.url_lists import ACTIONS, classify_captures, build_validity_intervals
from tests.llm.corpora import make_partitioned_df, with_conflicting_columns

CAPTURES_SCHEMA = "id long, url string, fetched_at timestamp"
ENTRIES_SCHEMA = (
    "pattern string, action string, category string, effective_at timestamp"
)


def epoch_day(days: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(days=days)


def test_classification_matches_hand_computed_cases(spark):
    entries = [
        ("bad.example", "block", "spam", epoch_day(10)),
        ("bad.example", "block", "spam", epoch_day(10)),
        ("*.Bad.Example.", "REMOVE", None, epoch_day(20)),
        ("https://bad.example/help/", "allow", None, epoch_day(12)),
        ("tie.example", "remove", None, epoch_day(1)),
        ("tie.example", "block", None, epoch_day(1)),
        (None, "block", "spam", epoch_day(1)),
        ("fine.example", "block", "spam", None),
        ("fine.example", "ponder", "spam", epoch_day(1)),
    ]
    cases = [
        ("http://bad.example", epoch_day(10) - timedelta(microseconds=1), False, None),
        ("http://bad.example", epoch_day(10), True, "bad.example"),
        ("http://bad.example", epoch_day(10), True, "bad.example"),
        ("http://bad.example", epoch_day(20), False, None),
        (
            "HTTPS://user@WWW.bad.example.:8080/x?y#z",
            epoch_day(15),
            True,
            "bad.example",
        ),
        ("http://notbad.example/bad.example", epoch_day(15), False, None),
        ("http://bad.example@fine.example", epoch_day(15), False, None),
        ("bad.example/help/faq?q=1", epoch_day(11), True, "bad.example"),
        ("bad.example/help/faq?q=1", epoch_day(15), False, "bad.example/help"),
        ("bad.example/helpless", epoch_day(15), True, "bad.example"),
        (
            "http://" + "a." * 5_000 + "tie.example" + "/b" * 5_000,
            epoch_day(9_999),
            True,
            "tie.example",
        ),
        ("http://bad.example", None, False, None),
        (None, epoch_day(15), False, None),
        ("", epoch_day(15), False, None),
    ]
    rows = [
        (capture_id, url, fetched_at)
        for capture_id, (url, fetched_at, _, _) in enumerate(cases)
    ]
    captures_df = with_conflicting_columns(
        make_partitioned_df(spark, rows, CAPTURES_SCHEMA)
    )
    classified_df = classify_captures(
        captures_df,
        with_conflicting_columns(make_partitioned_df(spark, entries, ENTRIES_SCHEMA)),
    )
    assert classified_df.columns[: len(captures_df.columns)] == captures_df.columns
    actual = sorted(
        (row.id, row.blocked, row.pattern) for row in classified_df.collect()
    )
    assert actual == [(capture_id, *case[2:]) for capture_id, case in enumerate(cases)]
    plan = classified_df._jdf.queryExecution().simpleString()
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)


def test_long_histories_match_point_in_time_replay(scattered):
    rng = random.Random(0)
    # Ordered from most to least specific.
    patterns = ["a.site.example/x", "a.site.example", "site.example/x", "site.example"]

    def random_timestamp() -> datetime:
        return epoch_day(
            rng.choice([-1, 1]) * rng.randrange(40) * 10.0 ** rng.randint(-9, 2)
        )

    entries = [
        (rng.choice(patterns), rng.choice(ACTIONS), "any", random_timestamp())
        for _ in range(400)
    ]
    rows = [
        (capture_id, rng.choice(patterns), random_timestamp())
        for capture_id in range(500)
    ]

    def classify_by_replay(url: str, fetched_at: datetime) -> tuple[bool, str | None]:
        sorted_entries = sorted(
            entries, key=lambda entry: (entry[3], -ACTIONS.index(entry[1]))
        )
        state = {
            pattern: action
            for pattern, action, _, effective_at in sorted_entries
            if effective_at <= fetched_at
        }
        matches = [
            p for p in patterns if p in url and state.get(p, "remove") != "remove"
        ]
        return (state[matches[0]] == "block", matches[0]) if matches else (False, None)

    classified_df = classify_captures(
        make_partitioned_df(scattered, rows, CAPTURES_SCHEMA),
        make_partitioned_df(scattered, entries, ENTRIES_SCHEMA),
    )
    actual = sorted(
        (row.id, row.blocked, row.pattern) for row in classified_df.collect()
    )
    assert actual == [
        (capture_id, *classify_by_replay(url, fetched_at))
        for capture_id, url, fetched_at in rows
    ]


def test_handles_empty_tables(spark):
    empty_entries_df = make_partitioned_df(spark, [], ENTRIES_SCHEMA)
    capture = (1, "a.example", epoch_day(1))
    assert build_validity_intervals(empty_entries_df).collect() == []
    assert (
        classify_captures(
            make_partitioned_df(spark, [capture], CAPTURES_SCHEMA), empty_entries_df
        )
        .first()
        .blocked
        is False
    )
    assert (
        classify_captures(
            make_partitioned_df(spark, [], CAPTURES_SCHEMA), empty_entries_df
        ).collect()
        == []
    )
