"""Remove long passages that occur more than once, byte for byte.

Every 400-byte string is filed under its anchor: the 32-byte gram in it with the
smallest hash.  Equal strings have equal anchors, so neighbouring strings with one
anchor form a segment, and only segments that share an anchor can share strings.
Segments that are equal as a whole need no further look.  The others under an
anchor are sorted as suffixes, once by what follows the anchor and once by what
precedes it: a mergesort that finds two suffixes' common extension by binary
search over prefix hashes and verifies it.  Two strings are equal exactly if they
lie in the same run of common extensions in both orders.

Runs of words are found in the same way, in texts that hold a code of fixed size for
each word.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cmp_to_key
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.storage import bound_batches, saved, scratch_table

LENGTH = 400
GRAM = 32
BASE = 0x9E3779B97F4A7C15
#: Texts are read in blocks of so many string starts.
BLOCK = 1 << 20
PLACE = np.uint64((1 << 24) - 1)
#: Anchors with more different segments are resolved by counting strings across tasks.
SORTED_SEGMENTS = 20_000
WORD = re.compile(rb"\S+")
#: Bytes of a word's code: few, as the codes of all texts are shuffled.
CODE = 6

SEGMENTS = "anchor long, segment long, doc_key long, start long, stop long, lead int, times int"


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes that start at each place."""
    h, step, power = data.astype(np.uint64) + np.uint64(1), 1, BASE
    while step < GRAM:
        h = h[:-step] * np.uint64(power) + h[step:]
        step, power = 2 * step, power * power % (1 << 64)
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _word_starts(data: np.ndarray, length: int) -> np.ndarray:
    """How many words start after white space within each string of ``length`` bytes."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    running = np.concatenate([[0], np.cumsum(space[:-1] & ~space[1:])])
    return running[length - 1:] - running[:len(data) - length + 1]


def segments(text: bytes, length: int = LENGTH,
             words: int | None = None) -> Iterator[tuple[int, int, int, int, int, int]]:
    """``(anchor, segment hash, start, stop, lead, times)`` of a text's segments.

    ``lead`` is the anchor's distance from ``start``.  Equal segments in a row, as
    periodic text has them, come as one with the number of ``times``.  With ``words``,
    segments whose strings all hold at least so many whole words are left out.
    """
    for first in range(0, len(text) - length + 1, BLOCK):
        data = np.frombuffer(text, dtype=np.uint8)[first:first + BLOCK + length - 1]
        grams = _gram_hashes(data)
        ranked = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
        anchor = (_sliding_least(ranked, length - GRAM + 1) & PLACE).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        stops = np.append(starts[1:], len(anchor)) + (length - 1)
        # The last word that starts in a string may be cut off.
        wanted = (np.ones(len(starts), dtype=bool) if words is None else
                  np.logical_or.reduceat(_word_starts(data, length) <= words, starts))
        held = None
        for at, start, stop, gram, want in zip(anchor[starts].tolist(), starts.tolist(), stops.tolist(),
                                               grams[anchor[starts]].view(np.int64).tolist(), wanted.tolist()):
            if not want:
                if held:
                    yield tuple(held)
                held = None
                continue
            value = xxhash.xxh3_64_intdigest(text[first + start:first + stop]) - (1 << 63)
            if held and held[0] == gram and held[1] == value:
                held[3], held[5] = first + stop, held[5] + 1
                continue
            if held:
                yield tuple(held)
            held = [gram, value, first + start, first + stop, at - start, 1]
        if held:
            yield tuple(held)


class Suffixes:
    """Sorted byte strings and the common extension of each with the next."""

    def __init__(self, strings: list[bytes], powers: np.ndarray):
        self.strings = strings
        self.hashes = []
        for s in strings:
            running = np.zeros(len(s) + 1, dtype=np.uint64)
            np.cumsum((np.frombuffer(s, dtype=np.uint8) + np.uint64(1)) * powers[:len(s)], out=running[1:])
            self.hashes.append(running.tolist())
        self.order = sorted(range(len(strings)), key=cmp_to_key(self.compare))
        self.common = np.array([self.extension(a, b) for a, b in zip(self.order, self.order[1:])], dtype=np.int64)

    def extension(self, a: int, b: int) -> int:
        """How many first bytes two strings share."""
        one, other = self.hashes[a], self.hashes[b]
        low, high = 0, min(len(one), len(other)) - 1
        while low < high:
            middle = (low + high + 1) // 2
            if one[middle] == other[middle]:
                low = middle
            else:
                high = middle - 1
        while self.strings[a][:low] != self.strings[b][:low]:  # equal hashes of different bytes
            low -= 1
        return low

    def compare(self, a: int, b: int) -> int:
        n = self.extension(a, b)
        one, other = self.strings[a][n:n + 1], self.strings[b][n:n + 1]
        return (one > other) - (one < other)

    def runs(self, depths: np.ndarray) -> np.ndarray:
        """For each depth and string, the number of its run of strings equal to that depth."""
        out = np.zeros((len(depths), len(self.order)), dtype=np.int64)
        out[:, self.order[1:]] = np.cumsum(self.common[None, :] < depths[:, None], axis=1)
        return out


def shared_stretches(found: list[tuple[bytes, int]], length: int = LENGTH) -> list[tuple[int, int] | None]:
    """For segments ``(bytes, lead)`` of one anchor, the stretch of each, counted from its
    anchor, that strings of ``length`` bytes also found in another segment cover."""
    powers = np.full(max(len(s) for s, _ in found), BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    after = Suffixes([s[lead:] for s, lead in found], powers)
    before = Suffixes([s[:lead][::-1] for s, lead in found], powers)
    n = len(found)
    least, most = np.full(n, length + 1), np.full(n, -1)
    step = max(1, 2_000_000 // n)
    for low in range(0, max(lead for _, lead in found) + 1, step):
        leads = np.arange(low, min(low + step, max(lead for _, lead in found) + 1))
        key = after.runs(length - leads) * n + before.runs(leads)
        order = np.argsort(key, axis=1, kind="stable")
        same = np.diff(np.take_along_axis(key, order, axis=1), axis=1) == 0
        twice = np.zeros(key.shape, dtype=bool)
        twice[:, 1:] |= same
        twice[:, :-1] |= same
        row, place = np.nonzero(twice)
        owner = order[row, place]
        np.minimum.at(least, owner, leads[row])
        np.maximum.at(most, owner, leads[row])
    return [(-int(b), length - int(a)) if b >= 0 else None for a, b in zip(least, most)]


def _segment_table(docs: DataFrame, length: int, words: int | None) -> DataFrame:
    def cut(batches):
        for batch in batches:
            rows = [(a, s, key, start, stop, lead, times)
                    for key, text in zip(batch.column("doc_key").to_pylist(), batch.column("text").to_pylist())
                    for a, s, start, stop, lead, times in segments(text, length, words)]
            if rows:
                kinds = [pa.int64()] * 5 + [pa.int32()] * 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    names=["anchor", "segment", "doc_key", "start", "stop", "lead", "times"])

    return docs.where(F.octet_length("text") >= length).mapInArrow(cut, SEGMENTS)


def _only_segments(docs: DataFrame, length: int, words: int) -> DataFrame:
    """``docs`` with zeros for all bytes outside the segments that ``words`` leaves.

    Zeros take next to no room when texts are shuffled.
    """
    def blank(batches):
        for batch in batches:
            keys, texts = [], []
            for key, text in zip(batch.column("doc_key").to_pylist(), batch.column("text").to_pylist()):
                found = list(segments(text, length, words))
                if found:
                    out = bytearray(len(text))
                    for _, _, start, stop, _, _ in found:
                        out[start:stop] = text[start:stop]
                    keys.append(key)
                    texts.append(bytes(out))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(texts, pa.binary())],
                                             names=["doc_key", "text"])

    return docs.where(F.octet_length("text") >= length).mapInArrow(blank, "doc_key long, text binary")


def _segment_bytes(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the ``wanted`` segments, each from the document that was noted for it."""
    by_doc = wanted.groupBy("doc_key").agg(
        F.collect_list(F.struct("anchor", "segment", "start", "lead", "size")).alias("found"))
    return (docs.join(by_doc, "doc_key")
            .select(F.explode("found").alias("s"), "text")
            .select("s.anchor", "s.segment", "s.lead",
                    F.expr("substring(text, CAST(s.start + 1 AS INT), CAST(s.size AS INT))").alias("bytes")))


def _by_sorting(found: DataFrame, length: int) -> DataFrame:
    """Shared stretches of segments under anchors with a bounded number of them."""
    def resolve(batches):
        rows = (r for b in batches for r in b.to_pylist())
        for anchor, group in groupby(rows, key=lambda r: r["anchor"]):
            # Repeated rows of the input bring the same segment more than once.
            group = list({r["segment"]: r for r in group}.values())
            shared = shared_stretches([(r["bytes"], r["lead"]) for r in group], length)
            out = [(anchor, r["segment"], *s) for r, s in zip(group, shared) if s]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                                 names=["anchor", "segment", "low", "high"])

    return (found.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(resolve, "anchor long, segment long, low long, high long"))


def _by_counting(found: DataFrame, length: int) -> DataFrame:
    """The same for anchors with any number of segments: their strings are counted one by one."""
    string = F.expr(f"substring(bytes, lead - distance + 1, {length})")
    least = F.greatest(F.lit(0), F.lit(length) + F.col("lead") - F.length("bytes"))
    strings = (found.withColumn("distance", F.explode(F.sequence(least, "lead")))
               .select("anchor", "segment", "distance", F.xxhash64(string).alias("h1"),
                       F.xxhash64(F.lit(1), string).alias("h2")))
    repeated = (strings.groupBy("h1", "h2")
                .agg(F.min(F.struct("segment", "distance")).alias("one"),
                     F.max(F.struct("segment", "distance")).alias("other"))
                .where("one <> other").select("h1", "h2"))
    return (strings.join(repeated, ["h1", "h2"])
            .groupBy("anchor", "segment")
            .agg((-F.max("distance")).cast("long").alias("low"),
                 (F.lit(length) - F.min("distance")).cast("long").alias("high")))


def repeated_spans(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """``doc_key`` and ``spans``, the stretches ``(start, stop)`` covered by repeated strings,
    for every document of ``docs(doc_key, text)`` that has any.  They may overlap.  With
    ``words``, strings that hold at least so many whole words may be left out."""
    with scratch_table(_segment_table(docs, length, words), "segments") as found:
        anchors = (found.groupBy("anchor")
                   .agg(F.sum("times").alias("n"), F.min("segment").alias("one"), F.max("segment").alias("other"))
                   .where("n > 1").select("anchor", (F.col("one") == F.col("other")).alias("alike")))
        shared = saved(found.join(anchors, "anchor"))
    if words is not None:
        docs = _only_segments(docs, length, words)
    differing = (shared.where("NOT alike").groupBy("anchor", "segment")
                 .agg(F.sum("times").alias("copies"),
                      F.min_by(F.struct("doc_key", "start", "lead", (F.col("stop") - F.col("start")).alias("size")),
                               F.struct("times", "doc_key", "start")).alias("at")))
    hot = (differing.groupBy("anchor").count()
           .select("anchor", (F.col("count") > SORTED_SEGMENTS).alias("hot")))
    wanted = saved(differing.join(hot, "anchor").select("anchor", "segment", "copies", "hot", "at.*"))
    stretches = _by_sorting(_segment_bytes(docs, wanted.where("NOT hot")), length)
    if not wanted.where("hot").isEmpty():
        stretches = stretches.unionByName(_by_counting(_segment_bytes(docs, wanted.where("hot")), length))
    # A segment with copies is repeated as a whole.
    known = wanted.select("anchor", "segment", (F.col("copies") > 1).alias("whole")).join(
        stretches, ["anchor", "segment"], "left")
    anchor_at = F.col("start") + F.col("lead")
    covered = shared.where("alike").select("doc_key", "start", "stop").unionByName(
        shared.where("NOT alike").join(known, ["anchor", "segment"]).where("whole OR low IS NOT NULL")
        .select("doc_key", F.when(F.col("whole"), F.col("start")).otherwise(anchor_at + F.col("low")).alias("start"),
                F.when(F.col("whole"), F.col("stop")).otherwise(anchor_at + F.col("high")).alias("stop")))
    return covered.distinct().groupBy("doc_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in (() if spans is None else spans)):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def kept_bytes(text: bytes, removed: list[tuple[int, int]]) -> bytes:
    edges = [0, *(e for span in removed for e in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def word_codes(text: bytes) -> bytes:
    """The codes of a text's words, one after the other."""
    hashes = b"".join(map(xxhash.xxh3_64_digest, WORD.findall(text)))
    return np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8)[:, :CODE].tobytes()


def _coded(docs: DataFrame) -> DataFrame:
    """``docs(doc_key, text)`` with the codes of the words as text."""
    def code(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_key"), pa.array(map(word_codes, batch.column("text").to_pylist()), pa.binary())],
                names=["doc_key", "text"])

    return docs.mapInArrow(code, "doc_key long, text binary")


def run_spans(text: bytes, runs: list[dict] | None) -> list[dict]:
    """Where ``runs``, spans of the text's word codes, lie in it, with the white space that follows."""
    if runs is None:
        return []
    at = [*(m.start() for m in WORD.finditer(text)), len(text)]
    return [{"start": at[-(-start // CODE)], "stop": at[stop // CODE]} for start, stop in merged(runs)]


def _with_spans(docs: DataFrame, length: int, words: int | None = None) -> DataFrame:
    """``row``, a struct of a document's columns so that their names can't clash, its ``spans``
    and, with ``words``, its ``runs``: the spans of word codes in repeated runs of so many words."""
    bound_batches(docs.sparkSession)
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc_key"))
    data = F.coalesce("row.text", F.lit("")).cast("binary")
    texts = keyed.select("doc_key", data.alias("text"))
    found = repeated_spans(texts, length, words)
    if words is not None:
        runs = repeated_spans(_coded(texts), CODE * words).withColumnRenamed("spans", "runs")
        found = found.join(runs, "doc_key", "full")
    return keyed.join(found, "doc_key", "left")


def repeated_text_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What removing repeated strings of ``length`` bytes does to each document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate removed runs) and
    ``kept_sha256`` of the remaining bytes, one row per input row.  A string counts as
    repeated if it also starts at any other place, in the same document or another;
    every occurrence is removed.  A null text counts as empty.
    """
    def report(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                removed = merged(spans)
                rows.append((len(text), sum(b - a for a, b in removed), len(removed),
                             hashlib.sha256(kept_bytes(text, removed)).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return (_with_spans(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), length)
            .select("row.doc_id", F.coalesce("row.text", F.lit("")).cast("binary").alias("text"), "spans")
            .mapInArrow(report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def remove_repeated_text(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """``docs`` with all their columns, without the bytes that repeated strings cover.

    Bytes of characters that a cut divides go too.  Null texts stay null.  With ``words``,
    every run of at least so many words that occurs more than once goes as well, however
    few bytes it has and whatever white space divides its words.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else
                          kept_bytes(t, merged([*(() if s is None else s), *run_spans(t, r)])).decode("utf-8", "ignore")
                          for t, s, r in zip(texts, spans, runs)], dtype=object)

    text, found = F.col("row.text"), _with_spans(docs, length, words)
    if words is None:
        found = found.withColumn("runs", F.lit(None).cast(found.schema["spans"].dataType))
    rest = F.when(F.coalesce("spans", "runs").isNotNull(), cut(text.cast("binary"), "spans", "runs")).otherwise(text)
    return found.select(
        *[rest.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def repeated_document_text(spark, data_dir: str) -> DataFrame:
    """Repeated 400-byte strings in all documents and what is left without them."""
    return repeated_text_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
