"""Find stretches of text that repeat one phrase over and over.

A run is a stretch of words that keeps repeating with some period.  Wherever a
run has period q, its words equal those q places later, so pairs of equal
k-grams that lie q words apart are seeds on the diagonal of lag q.  The gram
length is the overlap that every run of such a period must have, and is larger
than the period: within a run a gram then recurs after exactly one period, and
only neighbouring occurrences need to be paired.  Each seed is extended along its
diagonal as far as the words agree; a table with the furthest place covered on
each lag keeps later seeds of the same run from being extended again.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.storage import bound_batches
from creditlens.llm.words import word_windows

MIN_WORDS = 24
MIN_REPEATS = 3

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = ("doc_id long, runs array<struct<start:long,length:long,period:long>>, "
          "strongest struct<start:long,length:long,period:long>, collapsed binary")


def numbered_words(text: bytes) -> tuple[np.ndarray, list[bytes]]:
    """Each word as the number of its distinct form, and the distinct forms."""
    numbers: dict[bytes, int] = {}
    parts = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
             for words in word_windows(text)]
    return np.concatenate(parts), list(numbers)


def longer_grams(grams: np.ndarray, step: int) -> np.ndarray:
    """Numbers for the grams made of the one at each place and the one ``step`` later;
    equal grams, and only those, get equal numbers."""
    pairs = grams[:-step] * (int(grams.max()) + 1) + grams[step:]
    return np.unique(pairs, return_inverse=True)[1]


def agreement(words: np.ndarray, start: int, lag: int, direction: int) -> int:
    """How many words from ``start`` on, forwards (1) or backwards (-1), equal those ``lag`` later."""
    total, step = 0, 64
    while True:
        low, high = (start, start + step) if direction > 0 else (start - step + 1, start + 1)
        low, high = max(low, 0), min(high, len(words) - lag)
        if low >= high:
            return total
        differs = np.flatnonzero(words[low:high] != words[low + lag:high + lag])
        if differs.size:
            return total + int(differs[0] if direction > 0 else high - low - 1 - differs[-1])
        total += high - low
        start += direction * (high - low)
        step *= 2


def seeds(grams: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int]]:
    """``(place, lag)`` of equal neighbouring grams with a lag in [low, high), by place."""
    order = np.argsort(grams, kind="stable")
    lag = np.where(grams[order[1:]] == grams[order[:-1]], np.diff(order), 0)
    found = np.flatnonzero((lag >= low) & (lag < high))
    found = found[np.argsort(order[found])]
    return zip(order[found].tolist(), lag[found].tolist())


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``min_words`` words and
    ``repeats`` periods, by start and period.

    A run of period q agrees with itself q places later over at least ``(repeats - 1) * q``
    words, and at least ``min_words - q``.  Periods are searched in doubling ranges, each
    with grams of a length between its largest period and that overlap.
    """
    if repeats < 3:
        raise ValueError("runs of fewer than three periods have no grams longer than a period to find them by")
    overlap = min(max(min_words - q, (repeats - 1) * q) for q in range(1, min_words + 1))
    low, size = 1, 1 << (overlap.bit_length() - 1)
    grams, made = words, 1
    covered: dict[int, int] = {}
    runs = []
    while len(words) >= max(min_words, repeats * low):
        while made < size:
            grams, made = longer_grams(grams, made), 2 * made
        if int(grams.max()) + 1 == len(grams):
            break  # no gram occurs twice, so no longer one does
        for place, lag in seeds(grams, low, size):
            if place < covered.get(lag, 0):
                continue
            before = agreement(words, place - 1, lag, -1) if place else 0
            after = agreement(words, place, lag, 1)
            covered[lag] = place + after
            length = before + after + lag
            if length >= max(min_words, repeats * lag):
                runs.append((place - before, length, lag))
        low, size = size, 2 * size
    return sorted(runs, key=lambda r: (r[0], r[2]))


def outside_repeats(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """True for the words that no run contains after its first period."""
    change = np.zeros(n + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) == 0


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every run in every whole text, and the texts with each run cut to one period.

    Returns one row per input row: ``doc_id``, ``runs`` (word number of the start,
    length and smallest period of each, by start and period), ``strongest`` (the run with
    the most repeats, the first and then shortest period among equals; null without runs)
    and ``collapsed`` (UTF-8 of the remaining words, joined by one space).  Runs count from
    24 words and three periods.  A null or empty text has no runs and an empty remainder.
    Repeated rows and null ids are kept; other columns are ignored; an empty table gives
    an empty result.
    """
    bound_batches(docs.sparkSession)

    def search(batches):
        for batch in batches:
            found, strongest, collapsed = [], [], []
            for text in batch.column("text").to_pylist():
                words, forms = numbered_words(text)
                runs = find_runs(words)
                named = [dict(zip(("start", "length", "period"), r)) for r in runs]
                found.append(named)
                strongest.append(max(named, default=None, key=lambda r: (
                    Fraction(r["length"], r["period"]), -r["start"], -r["period"])))
                kept = words[outside_repeats(len(words), runs)] if runs else words
                collapsed.append(b" ".join([forms[w] for w in kept.tolist()]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(RUN)), pa.array(strongest, RUN),
                 pa.array(collapsed, pa.binary())], names=["doc_id", "runs", "strongest", "collapsed"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
            .mapInArrow(search, SCHEMA))


def run_report(docs: DataFrame) -> DataFrame:
    """A summary of ``periodic_runs``: the number of runs, the strongest one, and digests
    of the list of runs and of the collapsed text, to compare corpora by."""
    found = periodic_runs(docs)
    best = F.col("strongest")
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
