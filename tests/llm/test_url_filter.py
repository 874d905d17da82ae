"""Captures are checked against the blocklist as of their fetch time. All sites are fictional."""

import random
from datetime import datetime, timedelta

from tests.comparison import collect_sorted_rows
from tillwatch.llm.url_filter import flag_blocked_captures, validity_intervals

ENTRIES_SCHEMA = (
    "pattern string, action string, effective_at timestamp_ntz, expires timestamp_ntz"
)
CAPTURES_SCHEMA = "n long, url string, fetched_at timestamp_ntz"
MICROSECOND = timedelta(microseconds=1)


def timestamp_on_day(day):
    return datetime(2024, 3, day, 2, 30)


def test_converts_entries_to_validity_intervals(table):
    entries = [
        *[("Site.example", "block", timestamp_on_day(1))] * 2,
        ("https://site.example/", "remove", timestamp_on_day(3)),
        ("site.example", "allow", timestamp_on_day(5)),
        ("site.example", " BLOCK", timestamp_on_day(5), timestamp_on_day(7)),
        ("site.example/a", "allow", timestamp_on_day(2), timestamp_on_day(2)),
        ("site.example/a/", "allow", timestamp_on_day(4)),
        *[
            (None, "block", timestamp_on_day(1)),
            ("", "block", timestamp_on_day(1)),
            ("x.example", None, timestamp_on_day(1)),
        ],
        *[("x.example", "ban", timestamp_on_day(1)), ("x.example", "block", None)],
    ]
    intervals_df = validity_intervals(
        table(entries, ENTRIES_SCHEMA, ["age", "labels"]), expires_at="expires"
    )
    assert collect_sorted_rows(
        intervals_df, "pattern", "action", "valid_from", "valid_to"
    ) == [
        ("site.example", "block", timestamp_on_day(1), timestamp_on_day(3)),
        ("site.example", "block", timestamp_on_day(5), timestamp_on_day(7)),
        ("site.example/a", "allow", timestamp_on_day(4), None),
    ]


def test_most_specific_active_entry_takes_precedence(table):
    entries = [
        ("bad.example", "block", timestamp_on_day(10)),
        ("bad.example", "remove", timestamp_on_day(20)),
        ("bad.example/docs", "allow", timestamp_on_day(12)),
        ("ads.bad.example", "block", timestamp_on_day(1)),
        ("2.1", "block", timestamp_on_day(1)),
        ("[2001:db8::1]", "block", datetime(1900, 1, 1)),
    ]
    cases = [
        ("http://bad.example", timestamp_on_day(10) - MICROSECOND, False),
        *[("http://bad.example", timestamp_on_day(10), True)] * 2,
        (
            "HTTPS://user@WWW.Bad.Example.:8080/x?y#z",
            timestamp_on_day(20) - MICROSECOND,
            True,
        ),
        ("bad.example", timestamp_on_day(20), False),
        ("http://bad.example/docs/a", timestamp_on_day(11), True),
        ("http://bad.example//%64ocs/a", timestamp_on_day(12), False),
        ("http://bad.example/docs2/%zz", timestamp_on_day(12), True),
        ("http://ads.bad.example/docs", timestamp_on_day(12), True),
        (
            "http://notbad.example/bad.example?u=@bad.example",
            timestamp_on_day(12),
            False,
        ),
        ("http://192.0.2.1/", timestamp_on_day(12), False),
        ("http://[2001:DB8::1]:80/", datetime(9999, 1, 1), True),
        (
            "http://" + "a." * 5000 + "bad.example" + "/b" * 5000,
            timestamp_on_day(12),
            True,
        ),
        *[
            (None, timestamp_on_day(12), False),
            ("", timestamp_on_day(12), False),
            ("http://bad.example", None, False),
        ],
    ]
    indexed_cases = [(n, *case) for n, case in enumerate(cases)]
    captures_df = table(indexed_cases, CAPTURES_SCHEMA, ["blocked", "time", "row"])
    flagged_df = flag_blocked_captures(
        captures_df, validity_intervals(table(entries, ENTRIES_SCHEMA))
    )
    expected = [(n, blocked, "mine") for n, _, _, blocked in indexed_cases]
    assert collect_sorted_rows(flagged_df, "n", "blocked", "time") == expected
    plan = flagged_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_long_history_matches_reference_as_of_lookup(table, either_slicing):
    rng = random.Random(0)

    def random_timestamp():
        return (
            datetime(1970, 1, 1)
            + rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 15)) * MICROSECOND
        )

    history = {
        random_timestamp(): rng.choice(["block", "allow", "remove"]) for _ in range(400)
    }
    fetch_times = [
        *history,
        *[ts - MICROSECOND for ts in history],
        *[random_timestamp() for _ in range(400)],
    ]
    entries_df = table(
        [("hot.example", action, ts) for ts, action in history.items()], ENTRIES_SCHEMA
    )
    captures_df = table(
        [(n, "http://hot.example/", ts) for n, ts in enumerate(fetch_times)],
        CAPTURES_SCHEMA,
    )

    def is_blocked_at(ts):
        latest = max(
            (effective_at for effective_at in history if effective_at <= ts),
            default=None,
        )
        return history.get(latest) == "block"

    flagged_df = flag_blocked_captures(captures_df, validity_intervals(entries_df))
    assert collect_sorted_rows(flagged_df, "n", "blocked") == list(
        enumerate(map(is_blocked_at, fetch_times))
    )


def test_matches_deeply_nested_patterns_and_urls(table):
    deep_pattern = "a." * 100 + "trap.example" + "/b" * 60_000
    intervals_df = validity_intervals(
        table([(deep_pattern, "block", timestamp_on_day(1))], ENTRIES_SCHEMA)
    )
    urls = [deep_pattern, f"www.{deep_pattern}/c", deep_pattern[:-2], deep_pattern[2:]]
    captures_df = table(
        [(n, url, timestamp_on_day(2)) for n, url in enumerate(urls)], CAPTURES_SCHEMA
    )
    flagged_df = flag_blocked_captures(captures_df, intervals_df)
    assert collect_sorted_rows(flagged_df, "n", "blocked") == list(
        enumerate([True, True, False, False])
    )


def test_empty_tables(table):
    empty_intervals_df = validity_intervals(table([], ENTRIES_SCHEMA))
    assert (
        flag_blocked_captures(table([], CAPTURES_SCHEMA), empty_intervals_df).collect()
        == []
    )
    flagged_df = flag_blocked_captures(
        table([(1, "a.example", timestamp_on_day(1))], CAPTURES_SCHEMA),
        empty_intervals_df,
    )
    assert collect_sorted_rows(flagged_df, "blocked", "listing") == [(False, None)]
