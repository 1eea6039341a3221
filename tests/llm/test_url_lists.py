import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from bandcast.llm import urls
from bandcast.llm.url_lists import apply_url_list, build_validity_intervals
from bandcast.session import create_small_df
from tests.llm.corpus import (
    preserves_conflicting_columns,
    records,
    with_conflicting_columns,
)

ENTRIES_SCHEMA = "pattern string, action string, listed_on date, expires_on date"
CAPTURES_SCHEMA = "id int, url string, fetched_at timestamp"


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


def timestamp_at_day(offset):
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(offset)


# All URLs and credentials below are synthetic test data.
LIST_CHANGELOG = [
    ("bad.test", "block", day(10), None),
    ("BAD.test.", "block", day(10), day(11)),
    ("bad.test", "remove", day(20), None),
    ("bad.test", "block", day(30), day(35)),
    ("bad.test", "allow", day(30), None),
    ("shop.bad.test/help/", "allow", day(12), None),
    ("old.test", "block", day(5), day(5)),
    (None, "block", day(0), None),
    ("", "block", day(0), None),
    ("fine.test", None, day(0), None),
    ("fine.test", "report", day(0), None),
    ("fine.test", "block", None, None),
]
EXPECTED_VERDICTS = [
    ("http://bad.test/", 9.999, None, False),
    ("http://bad.test/", 10, "bad.test", True),
    ("http://bad.test/", 10, "bad.test", True),
    ("https://me:secret@WWW.Bad.Test.:8080/a?b#c", 19.999, "bad.test", True),
    ("bad.test", 20, None, False),
    ("bad.test", 34, "bad.test", True),
    ("bad.test", 35, None, False),
    ("http://notbad.test/bad.test?u=http://bad.test", 15, None, False),
    ("http://a.shop.bad.test/help/returns", 11, "bad.test", True),
    ("http://a.shop.bad.test/help/returns", 12, "shop.bad.test/help", False),
    ("http://shop.bad.test/helpers", 12, "bad.test", True),
    ("http://" + "a." * 50_000 + "bad.test" + "/b" * 50_000, 15, "bad.test", True),
    ("http://fine.test/", 15, None, False),
    ("", 15, None, False),
    (None, 15, None, False),
    ("http://bad.test/", None, None, False),
]


def test_builds_non_overlapping_intervals_from_changelog(spark):
    assert sorted(
        build_validity_intervals(
            create_small_df(spark, LIST_CHANGELOG, ENTRIES_SCHEMA)
        ).collect()
    ) == [
        ("bad.test", "block", day(10), day(20)),
        ("bad.test", "block", day(30), day(35)),
        ("shop.bad.test/help", "allow", day(12), None),
    ]


def test_applies_most_specific_entry_as_of_fetch_time(spark):
    rows = [
        (i, url, days and timestamp_at_day(days))
        for i, (url, days, _, _) in enumerate(EXPECTED_VERDICTS)
    ]
    captures_df = with_conflicting_columns(
        create_small_df(spark, rows, CAPTURES_SCHEMA), "pattern", "blocked"
    )
    entries_df = with_conflicting_columns(
        create_small_df(spark, LIST_CHANGELOG, ENTRIES_SCHEMA), "valid_from", "url"
    )
    actual = records(apply_url_list(captures_df, entries_df).orderBy("id"))
    assert [(row["matched_pattern"], row["blocked"]) for row in actual] == [
        v[2:] for v in EXPECTED_VERDICTS
    ]
    assert preserves_conflicting_columns(actual)


def test_hot_domain_spanning_multiple_ranges_matches_changelog_replay(spark):
    rng = random.Random(0)
    domains = ["hot.test"] * 12 + [f"site{i}.test" for i in range(12)]
    log = {
        (rng.choice(domains), rng.randrange(100)): rng.choice(["block", "remove"])
        for _ in range(60)
    }
    fetches = [
        (rng.choice(domains), rng.choice([50, rng.randrange(100)]))
        for _ in range(12_000)
    ]
    entries = [
        (domain, action, day(offset), None) for (domain, offset), action in log.items()
    ]
    entries.append(("deep.other.test", "block", day(0), None))
    captures = [
        (i, f"http://h{i}.{domain}/", timestamp_at_day(fetch_day))
        for i, (domain, fetch_day) in enumerate(fetches)
    ]

    def is_blocked_as_of(domain, fetch_day):
        actions = [
            log[key] for key in sorted(log) if key[0] == domain and key[1] <= fetch_day
        ]
        return actions[-1:] == ["block"]

    result_df = apply_url_list(
        create_small_df(spark, captures, CAPTURES_SCHEMA),
        create_small_df(spark, entries, ENTRIES_SCHEMA).drop("expires_on"),
    )
    actual = [row["blocked"] for row in records(result_df.orderBy("id"))]
    assert actual == [is_blocked_as_of(*fetch) for fetch in fetches]


@pytest.mark.parametrize("n_captures, log", [(0, LIST_CHANGELOG), (2, []), (0, [])])
def test_empty_tables(spark, n_captures, log):
    captures_df = create_small_df(
        spark, [(1, "bad.test", timestamp_at_day(15))] * n_captures, CAPTURES_SCHEMA
    )
    result_df = apply_url_list(captures_df, create_small_df(spark, log, ENTRIES_SCHEMA))
    assert [row["blocked"] for row in records(result_df)] == [False] * n_captures


def test_equivalent_urls_have_same_sort_key(spark):
    url_variants = [
        "https://www.Example.org/a/?y=2&x=1#top",
        "example.org:80//a?x=1&y=2&",
        None,
    ]
    keys_df = spark.range(1).select(
        *(urls.sort_key(F.lit(url).cast("string")) for url in url_variants)
    )
    assert list(keys_df.first()) == ["org,example)/a?x=1&y=2"] * 2 + [None]
