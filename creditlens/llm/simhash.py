"""Find near-duplicate documents by SimHash fingerprints and vantage-point trees.

Two fingerprints that differ in at most d bits differ in at most d // 2 bits in
one of their halves.  For each half a vantage-point tree splits the space of
32-bit keys by Hamming distance to chosen points.  By the triangle inequality a
key's neighbours lie in its own shard or, if it is close to a boundary, in the
shards beyond it, so it visits those too.  Inside a shard the same splitting goes
on until few keys are left to compare exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.graph import component_roots
from creditlens.llm.storage import bound_batches, saved

HASH_SEED = 42
SHINGLE = 3
MAX_BITS = 3
SHARD_POINTS = 20_000
TREE_SAMPLE = 20_000
LEAF_POINTS = 256
HALF = np.uint64(32)


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    ASCII letters are lower-cased, words end at ASCII white space, and a text of
    fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], HASH_SEED)
                       for a, b in zip(starts, ends[min(shingle, len(words)) - 1:])], dtype="<u8")
    ones = sum(np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little").sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), 65_536))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, a hash of the text and the fingerprint as a signed number, for every row."""
    bound_batches(docs.sparkSession)

    def run(batches):
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()],
                             dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(found.view(np.int64))],
                names=["doc_id", "text_hash", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
            .mapInArrow(run, "doc_id long, text_hash long, fingerprint long"))


class VantageTree:
    """Splits keys into those within ``radius`` bits of a vantage point and the others."""

    def __init__(self, sample: np.ndarray, leaves: int, first: int = 0):
        self.leaf, self.leaves = first, 1
        if leaves < 2 or len(sample) < 2:
            return
        distance = np.bitwise_count(sample ^ sample[0])
        radius = int(np.median(distance))
        if distance.max() <= radius:
            radius = int(distance.max()) - 1
        if radius < 0:
            return
        near = distance <= radius
        self.vantage, self.radius = sample[0], radius
        self.inside = VantageTree(sample[near][1:], leaves // 2, first)
        self.outside = VantageTree(sample[~near], leaves - leaves // 2, first + self.inside.leaves)
        self.leaves = self.inside.leaves + self.outside.leaves

    def visits(self, keys: np.ndarray, reach: int, at: np.ndarray | None = None,
               home: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(leaf, places of keys, whether they live there)`` for all leaves within ``reach``."""
        if at is None:
            at, home = np.arange(len(keys)), np.ones(len(keys), dtype=bool)
        if not len(at):
            return
        if self.leaves == 1:
            yield self.leaf, at, home
            return
        distance = np.bitwise_count(keys[at] ^ self.vantage).astype(np.int16)
        near = distance <= self.radius
        for side, reaches, lives in ((self.inside, distance - reach <= self.radius, near),
                                     (self.outside, distance + reach > self.radius, ~near)):
            yield from side.visits(keys, reach, at[reaches], (home & lives)[reaches])


class Groups:
    """Union-find over the rows of one shard."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        found = self.parent[rows]
        while (up := self.parent[found] != found).any():
            found[up] = self.parent[found[up]]
        self.parent[rows] = found
        return found

    def join(self, rows: np.ndarray) -> None:
        roots = self.roots(rows)
        self.parent[roots] = roots.min()


def link_shard(values: np.ndarray, keys: np.ndarray, home: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the row of its group's root, over all pairs that involve a home row."""
    groups = Groups(len(values))
    tree = VantageTree(np.random.default_rng(0).permutation(keys[home]), -(-int(home.sum()) // LEAF_POINTS))
    for _, at, lives in tree.visits(keys, max_bits // 2):
        others = values[at]
        # Visitors of the shard are compared with the rows that live here, not with each other.
        for row in at[lives & home[at]]:
            close = at[np.bitwise_count(others ^ values[row]) <= max_bits]
            if len(close) > 1:
                groups.join(close)
    return groups.roots(np.arange(len(values)))


def near_links(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints at most ``max_bits`` apart,
    directly or through others: as many as fingerprints at most, not one for each pair."""
    count = points.count()
    sample = np.array([r[0] for r in points.sample(min(1.0, TREE_SAMPLE / max(1, count)), seed=5)
                      .limit(2 * TREE_SAMPLE).collect()], dtype=np.int64).view(np.uint64)
    leaves = -(-count // SHARD_POINTS)
    low = np.uint64(0xFFFFFFFF)
    trees = [VantageTree(half, leaves) for half in (sample >> HALF, sample & low)]

    def deal(batches):
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            unsigned = values.view(np.uint64)
            for half, keys in enumerate((unsigned >> HALF, unsigned & low)):
                for leaf, at, home in trees[half].visits(keys, max_bits // 2):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), 2 * leaf + half)), pa.array(values[at]), pa.array(home)],
                        names=["shard", "fingerprint", "home"])

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        values = shard["fingerprint"].to_numpy().view(np.uint64)
        keys = values & low if shard["shard"].iloc[0] % 2 else values >> HALF
        root = link_shard(values, keys, shard["home"].to_numpy(), max_bits)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": values[linked].view(np.int64), "b": values[root[linked]].view(np.int64)})

    return (points.mapInArrow(deal, "shard long, fingerprint long, home boolean")
            .groupBy("shard").applyInPandas(link, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of ``max_bits`` or fewer bits.

    Returns ``doc_id``, ``text_hash``, ``fingerprint`` (signed) and ``component_id``, the
    smallest doc_id of the group, for every row.  Texts that are null or without
    words have fingerprint 0 and are linked like any others.  Rows without an id
    take part; a group of such rows alone has no component_id.
    """
    rows = saved(fingerprints(docs, shingle))
    points = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = component_roots(near_links(points.select("fingerprint"), max_bits))
    root = F.coalesce("root", "fingerprint")
    rooted = (points.join(roots, points["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_id", root.alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (rows.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "text_hash", "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: that with the smallest id."""
    found = near_duplicates(docs, shingle, max_bits)
    keys = ["doc_id", "text_hash"]
    # Groups without any id are told apart by their text.
    group = [F.col("component_id"), F.when(F.col("component_id").isNull(), F.col("fingerprint"))]
    keep = (found.groupBy(*[g.alias(f"g{i}") for i, g in enumerate(group)])
            .agg(F.min_by(F.struct(*keys), F.struct(F.col("doc_id").isNull(), *keys)).alias("k"))
            .select(F.col("k.doc_id").alias("_id"), F.col("k.text_hash").alias("_text_hash")))
    # The row as one column, so that no name of its columns can clash.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                       F.xxhash64("text").alias("hash"))
    kept = rows.join(keep, rows["id"].eqNullSafe(keep["_id"]) & (rows["hash"] == keep["_text_hash"]), "left_semi")
    return kept.dropDuplicates(["id", "hash"]).select("row.*")


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
