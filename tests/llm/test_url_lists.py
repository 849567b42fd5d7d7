"""URL lists against a row-by-row reading of the list history."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from mlworks.llm.url_lists import match_url_lists, validity_intervals

CAPTURES = "id long, url string, fetched_at timestamp, pattern string, lists string"
ENTRIES = "list_name string, pattern string, dated timestamp, listed boolean, period int"
START = datetime(2023, 1, 1)

# Made up for the test: each URL with all patterns that cover it.
URLS = {
    "http://www.a.example/x/y?q=1#f": {"www.a.example", "a.example", "example", "www.a.example/x", "www.a.example/x/y"},
    "HTTPS://user:pw@A.example:8080/X//y/": {"a.example", "example", "a.example/x", "a.example/x/y"},
    "//b.example.": {"b.example", "example"},
    "https://aa.example?u=http://a.example/": {"aa.example", "example"},
    "not a url": set(), "": set(), None: set(),
}


def test_matches_equal_the_history(spark):
    rng = random.Random(2)
    patterns = sorted(set().union(*URLS.values()) | {"c.example", "a.example/y"})
    entries = [(rng.choice("pq"), rng.choice(patterns), START + timedelta(days=rng.randrange(400)), rng.random() < 0.6, 1)
               for _ in range(150)]
    entries += [("p", " A.Example ", START, None, 1), (None, "example", START, True, 1), ("q", None, START, True, 1), ("q", "example", None, True, 1)]
    urls = list(URLS)
    captures = [(i, rng.choice(urls), START + timedelta(hours=rng.randrange(9600)), "x", "y") for i in range(400)]
    captures += [captures[0], captures[0], (900, urls[0], None, None, None)]
    got = match_url_lists(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(entries, ENTRIES))
    assert got.columns == ["id", "url", "fetched_at", "pattern", "lists", "blocked"]

    def active(name, pattern, at):
        past = [(d, listed is not False) for n, p, d, listed, _ in entries
                if n == name and p and p.strip().lower() == pattern and d and d <= at]
        return bool(past) and max(past)[1]

    want = [(i, sorted(n for n in "pq" if at and any(active(n, p, at) for p in URLS[url]))) for i, url, at, _, _ in captures]
    assert sorted((r.id, r.lists) for r in got.collect()) == sorted(want)
    assert all(r.blocked == bool(r.lists) for r in got.collect())
    assert 50 < sum(bool(x) for _, x in want) < 390
    plan = got._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], ENTRIES), spark.createDataFrame([(1, "http://a.b/", START, "", "")], CAPTURES)
    assert validity_intervals(none).collect() == []
    assert [(r.lists, r.blocked) for r in match_url_lists(some, none).collect()] == [([], False)]
    assert match_url_lists(some.limit(0), none).collect() == []
