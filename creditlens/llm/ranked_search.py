"""Rank all documents by the terms they share with each of a set of items.

A document's score sums, over an item's terms, the term's rarity times how much of
the document it makes up.  For every item, bitmaps of its terms' documents are
merged into one mask per document, and documents with equal masks form a group.
The terms of a mask bound the scores in its group.  Groups are scored from the
highest bound down, until no further one can reach the item's best documents.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.storage import bound_batches, saved
from creditlens.llm.words import word_windows

#: Items are searched in blocks of about so many bytes, which every task holds.
ITEM_BLOCK_BYTES = 4 << 20

#: One in so many documents is searched first, for scores that the others must reach.
FIRST_SHARE = 64

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

MASK_BITS = 32


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: ``doc_id``, ``n`` (all its terms) and how often it has each known term."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        number = shared.value.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text").to_pylist():
                found, n = Counter(), 0
                for words in word_windows(text.translate(TERM_BYTES)):
                    n += len(words)
                    found.update(map(number, words))
                found.pop(None, None)
                sizes.append(n)
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "counts"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
            .mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>"))


class Postings:
    """A block of documents by term: which hold it, and what it adds to each one's score."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, all_terms: int):
        terms, counts = batch.column("terms"), batch.column("counts")
        self.doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        n = batch.column("n").to_numpy()
        room = 12 * (75 + (25 * n * documents) // all_terms)
        held = np.diff(terms.offsets.to_numpy())
        doc = np.repeat(np.arange(len(n)), held)
        term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy()
        gain = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + room[doc]))
        order = np.argsort(term, kind="stable")
        self.doc, self.gain = doc[order], gain[order]
        self.ends = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The term's documents, ascending, and its gains."""
        held = slice(self.ends[term], self.ends[term + 1])
        return self.doc[held], self.gain[held]


def mask_groups(found: list[tuple[np.ndarray, np.ndarray, int]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's group and each group's highest possible score, for terms given as
    (documents, gains, times in the item).  Documents with the same terms share a group."""
    group, bound = np.zeros(size, dtype=np.int64), np.zeros(1, dtype=np.int64)
    for first in range(0, len(found), MASK_BITS):
        part = found[first:first + MASK_BITS]
        masks = np.zeros(size, dtype=np.int64)
        for bit, (docs, _, _) in enumerate(part):
            masks[docs] |= 1 << bit
        masks, group = np.unique(group << MASK_BITS | masks, return_inverse=True)
        best = np.array([times * gains.max() for _, gains, times in part], dtype=np.int64)
        bound = bound[masks >> MASK_BITS] + (masks[:, None] >> np.arange(len(part)) & 1) @ best
    return group, bound


def best_documents(postings: Postings, item: list[tuple[int, int]], best: tuple[np.ndarray, np.ndarray],
                   k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of the block and of ``best`` (scores and ids, best first), all of at
    least ``floor``.  ``item`` holds its distinct terms, each with its number of times."""
    found = [(*postings.of(term), times) for term, times in item]
    found = [f for f in found if f[0].size]
    if not found:
        return best
    group, bound = mask_groups(found, len(postings.doc_ids))
    order = np.argsort(-bound, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    place, bound = rank[group], bound[order]
    members = np.cumsum(np.bincount(place))
    done = 0
    while done < len(bound):
        least = max(floor, int(best[0][k - 1])) if len(best[0]) >= k else floor
        if bound[done] < least:
            break
        # The next groups, of k documents or more, as far as they can still qualify.
        seen = members[done - 1] if done else 0
        stop = min(int(np.searchsorted(members, seen + k)) + 1, int(np.searchsorted(-bound, -least, side="right")))
        docs = np.flatnonzero((place >= done) & (place < stop))
        scores = np.zeros(len(docs), dtype=np.int64)
        for holders, gains, times in found:
            at = np.minimum(np.searchsorted(holders, docs), len(holders) - 1)
            scores += np.where(holders[at] == docs, times * gains[at], 0)
        good = scores >= least
        scores = np.concatenate([best[0], scores[good]])
        ids = np.concatenate([best[1], postings.doc_ids[docs[good]]])
        top = np.lexsort((ids, -scores))[:k]
        best, done = (scores[top], ids[top]), stop
    return best


def search_items(counted: DataFrame, items: list[list[tuple[int, int]]], weights: np.ndarray, documents: int,
                 all_terms: int, k: int, floors: list[int]) -> DataFrame:
    """``item`` (its number), ``doc_id`` and ``score`` of its ``k`` best documents, none below its floor."""
    shared = counted.sparkSession.sparkContext.broadcast((items, weights, floors))

    def search(batches):
        items, weights, floors = shared.value
        nobody = np.zeros(0, dtype=np.int64)
        best = [(nobody, nobody)] * len(items)
        for batch in batches:
            if batch.num_rows:
                postings = Postings(batch, weights, documents, all_terms)
                best = [best_documents(postings, item, b, k, floor) for item, b, floor in zip(items, best, floors)]
        number = np.repeat(np.arange(len(items), dtype=np.int32), [len(b[0]) for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(number), pa.array(np.concatenate([nobody, *(b[1] for b in best)])),
             pa.array(np.concatenate([nobody, *(b[0] for b in best)]))], names=["item", "doc_id", "score"])

    found = counted.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(
        search, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that match each item best.

    Returns ``item_id``, ``rank`` (from 1, highest score first, ties by smaller id),
    ``doc_id`` and ``score`` (above 0).  An item's repeated terms count as often as they
    occur.  Null texts have no terms; items without matches have no rows.  Rows repeating
    an item's id and text count once; the same id with other texts is ranked for each.
    Repeated documents are ranked one by one; those without an id count towards the
    statistics and are not returned.  Empty tables give an empty result.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    blocks = 1 + total // ITEM_BLOCK_BYTES
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = _ranked_block(docs, rows, k)
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)],
                                      f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        part = saved(part.join(names, "item").select("item_id", "rank", "doc_id", "score"))
        found = part if found is None else found.union(part)
    return found


def _ranked_block(docs: DataFrame, rows: list, k: int) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    items = [[(vocabulary.setdefault(t, len(vocabulary)), times) for t, times in Counter(terms_of(r["text"])).items()]
             for r in rows]
    counted = saved(term_counts(docs, vocabulary))
    documents, all_terms = counted.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))

    def search(some: DataFrame, floors: list[int]) -> DataFrame:
        return search_items(some, items, weights, documents, max(all_terms, 1), k, floors)

    floors = [1] * len(items)
    first = counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0)
    for r in search(first, floors).where(F.col("rank") == k).collect():
        floors[r["item"]] = max(1, r["score"])
    return search(counted, floors)


def benchmark_matches(spark, data_dir: str) -> DataFrame:
    """The 20 documents most like each benchmark item."""
    return ranked_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            spark.read.parquet(f"{data_dir}/benchmark.parquet"))
