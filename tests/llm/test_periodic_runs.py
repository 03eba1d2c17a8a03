"""Periodic runs against a search of every start and period."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditlens.llm import periodic_runs


def every_run(words, min_words=24, repeats=3):
    """Each maximal stretch with its smallest period, by trying all lags."""
    n, found = len(words), {}
    for lag in range(1, n // repeats + 1):
        place = 0
        while place < n - lag:
            end = place
            while end < n - lag and words[end] == words[end + lag]:
                end += 1
            length = end - place + lag
            if end > place and length >= max(min_words, repeats * lag):
                found.setdefault((place, length), lag)
            place = end + 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.text("ab", min_size=1, max_size=9), st.integers(1, 14)), max_size=8))
def test_runs_equal_those_of_a_full_search(phrases):
    text = "".join(phrase * times for phrase, times in phrases)
    words = np.array([ord(c) for c in text], dtype=np.int64)
    assert sorted(periodic_runs.find_runs(words)) == every_run(text)


def test_long_periods_and_nested_runs():
    rng = np.random.default_rng(3)
    inner = [7] * 30
    block = [*rng.integers(0, 50, 90), *inner, *rng.integers(0, 50, 40)]
    words = np.array([*rng.integers(0, 50, 20), *(block * 4), 99, *rng.integers(0, 3, 60)], dtype=np.int64)
    found = periodic_runs.find_runs(words)
    assert found == every_run(words.tolist())
    assert {p for _, _, p in found} >= {1, 160}


def test_tables_with_odd_rows(spark):
    # Made-up texts.
    phrase = "press any key "
    rows = [(1, "start " + phrase * 10 + "end", 0), (2, None, 0), (3, "", 0), (None, "a " * 30, 0), (1, "one two", 0),
            (4, "\t\n x y \x0b z", 0), (5, "word " * 400_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    got = {(r["doc_id"], len(r["collapsed"])): r for r in periodic_runs.periodic_runs(docs).collect()}
    by_text = {bytes(r["collapsed"]): r for r in got.values()}
    assert len(got) == len(rows)
    hit = by_text[b"start press any key end"]
    assert [tuple(r) for r in hit["runs"]] == [(1, 30, 3)] and tuple(hit["strongest"]) == (1, 30, 3)
    assert tuple(by_text[b"word"]["strongest"]) == (0, 400_000, 1)
    assert by_text[b"a"]["doc_id"] is None
    assert by_text["x y z".encode()]["runs"] == [] and by_text[b"one two"]["strongest"] is None
    assert periodic_runs.periodic_runs(docs.where("doc_id < 0")).count() == 0


def test_report(spark):
    docs = spark.createDataFrame([(1, "go " * 25), (2, None)], "doc_id long, text string")
    one, two = periodic_runs.run_report(docs).orderBy("doc_id").collect()
    digest = lambda text: hashlib.sha256(text).hexdigest()
    assert tuple(one) == (1, 1, 0, 25, 1, 25_000, digest(b"0,25,1\n"), digest(b"go"))
    assert tuple(two) == (2, 0, None, None, None, None, digest(b""), digest(b""))


def test_fewer_than_three_periods_are_refused():
    with pytest.raises(ValueError):
        periodic_runs.find_runs(np.zeros(50, dtype=np.int64), repeats=2)
