"""Pack tokenized documents into fixed-length training sequences.

Pieces of full length fill a sequence by themselves.  The others are dealt into
shards, and a grouping genetic algorithm packs each shard: an individual is a
grouping of pieces into bins; crossover puts well-filled bins of one parent into
the other, drops the bins that hold the same pieces twice, and best-fits the
displaced pieces.  Several islands, each a Spark task, evolve every shard; after
each epoch an island's best individual moves to its neighbour.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.storage import bound_batches, saved
from creditlens.llm.tokenization import TextEncoder, tokenizer_file

SEQUENCE = 2048
END_OF_TEXT = 0
SHARD_PIECES = 8192

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_points(length: int, size: int) -> list[int]:
    """Starts of a document's pieces: all of full size but perhaps the first."""
    first = length % size or size
    return [0, *range(first, length, size)]


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """One row per piece: where it starts in its document's ids, its length and
    the CRC-32 of its ids.  A null text is empty and gives its end mark alone."""
    bound_batches(docs.sparkSession)

    def cut(batches):
        encoder = TextEncoder(tokenizer, keep=lambda ids: np.asarray(ids, dtype="<u4").tobytes())
        end = np.array([END_OF_TEXT], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = b"".join(encoder.whole(text)) + end
                starts = cut_points(len(ids) // 4, size)
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids) // 4])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b])))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds)], names=names)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(cut, PIECE_SCHEMA))


class Packing:
    """Bins of pieces under construction; finds the tightest open bin in constant time."""

    def __init__(self, lengths: Sequence[int], size: int):
        self.lengths, self.size = lengths, size
        self.bins: list[list[int]] = []
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]
        self.rooms = 0  # bit r is set if some bin has room r

    def add_bin(self, pieces: list[int], room: int) -> None:
        self._open(len(self.bins), room)
        self.bins.append(pieces)

    def _open(self, at: int, room: int) -> None:
        self.by_room[room].append(at)
        self.rooms |= 1 << room

    def best_fit(self, pieces: Iterable[int]) -> None:
        for p in pieces:
            need = self.lengths[p]
            fits = self.rooms >> need
            if not fits:
                self.add_bin([p], self.size - need)
                continue
            room = need + (fits & -fits).bit_length() - 1
            at = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms ^= 1 << room
            self.bins[at].append(p)
            self._open(at, room - need)


def room_left(pieces: Sequence[int], lengths: Sequence[int], size: int) -> int:
    return size - sum(lengths[p] for p in pieces)


def fitness(bins: Sequence[Sequence[int]], lengths: Sequence[int]) -> tuple[int, int]:
    """Fewer bins first, then unevenly filled ones, which leave room to close a bin."""
    return -len(bins), sum(sum(lengths[p] for p in b) ** 2 for b in bins)


def crossover(into: list[list[int]], source: list[list[int]], lengths: Sequence[int], size: int,
              rng: random.Random) -> list[list[int]]:
    """A child of ``into`` with some of the best-filled bins of ``source``."""
    ranked = sorted(source, key=lambda b: room_left(b, lengths, size))
    best = ranked[:max(1, len(ranked) // 2)]
    injected = rng.sample(best, max(1, len(best) // 2))
    taken = {p for b in injected for p in b}
    child, displaced = Packing(lengths, size), []
    for b in injected:
        child.add_bin(list(b), room_left(b, lengths, size))
    for b in into:
        if taken.isdisjoint(b):
            child.add_bin(list(b), room_left(b, lengths, size))
        else:
            displaced += [p for p in b if p not in taken]
    # The emptiest bin is dissolved too, so that a child can have one bin less.
    emptiest = max(range(len(child.bins)), key=lambda i: room_left(child.bins[i], lengths, size))
    displaced += child.bins[emptiest]
    rest = Packing(lengths, size)
    for i, b in enumerate(child.bins):
        if i != emptiest:
            rest.add_bin(b, room_left(b, lengths, size))
    rest.best_fit(sorted(displaced, key=lambda p: -lengths[p]))
    return rest.bins


def first_individual(lengths: Sequence[int], size: int, rng: random.Random,
                     jitter: float) -> list[list[int]]:
    """Best fit of the pieces in falling order, disturbed by ``jitter``."""
    packing = Packing(lengths, size)
    packing.best_fit(sorted(range(len(lengths)),
                            key=lambda p: -lengths[p] * (1 + jitter * rng.random())))
    return packing.bins


def evolve(lengths: Sequence[int], size: int, seed: int, newcomers: Sequence[list[list[int]]] = (),
           population: int = 4, generations: int = 12) -> list[list[int]]:
    """The best grouping that one island finds; it stops at the least possible number of bins."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // size)
    people = [*newcomers]
    while len(people) < population and not any(len(p) <= least for p in people):
        people.append(first_individual(lengths, size, rng, 0.1 * len(people)))
    people.sort(key=lambda p: fitness(p, lengths), reverse=True)
    for _ in range(generations):
        if not people[0] or len(people[0]) <= least:
            break
        one, other = rng.sample(people, 2)
        people[-1] = crossover(one, other, lengths, size, rng)
        people.sort(key=lambda p: fitness(p, lengths), reverse=True)
    return people[0]


def _as_bins(numbers: Sequence[int]) -> list[list[int]]:
    bins: list[list[int]] = [[] for _ in range(max(numbers, default=-1) + 1)]
    for p, b in enumerate(numbers):
        bins[b].append(p)
    return bins


def _epoch(cells: DataFrame, size: int, epoch: int, islands: int) -> DataFrame:
    """Evolve every (shard, island) for one epoch and gather each shard's individuals."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                lengths = row["lengths"]
                newcomers = [_as_bins(b) for b in row["newcomers"]]
                bins = evolve(lengths, size, seed=epoch * islands + row["island"], newcomers=newcomers)
                number, offset = [0] * len(lengths), [0] * len(lengths)
                for n, b in enumerate(bins):
                    at = 0
                    for p in b:
                        number[p], offset[p] = n, at
                        at += lengths[p]
                count, fill = fitness(bins, lengths)
                yield pa.RecordBatch.from_pylist(
                    [{"shard": row["shard"], "island": row["island"], "rank": [count, fill],
                      "bins": number, "offsets": offset}],
                    schema=pa.schema([("shard", pa.int64()), ("island", pa.int32()),
                                      ("rank", pa.list_(pa.int64())), ("bins", pa.list_(pa.int32())),
                                      ("offsets", pa.list_(pa.int32()))]))

    return cells.mapInArrow(
        run, "shard long, island int, rank array<long>, bins array<int>, offsets array<int>")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, islands: int = 3,
                   epochs: int = 2) -> DataFrame:
    """Pack all documents into as few sequences of ``size`` tokens as the search finds.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence,
    gapless from 0.  A document is its tokens and one end mark; only longer ones
    than a sequence are cut.  A null text counts as empty.  Repeated rows are
    packed as often as they occur.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = (saved(tokenized_pieces(docs, tokenizer, size))
              .withColumn("_row", F.monotonically_increasing_id()))
    alone = pieces.where(F.col("length") == size).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.col("_row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    partial = pieces.where(F.col("length") < size)
    shards = max(1, -(-partial.count() // SHARD_PIECES))
    item = F.struct("length", "doc_id", "piece", "start", "ids_crc32")
    dealt = saved(partial
                  .groupBy(F.pmod(F.xxhash64("_row"), F.lit(shards)).alias("shard"))
                  .agg(F.sort_array(F.collect_list(item)).alias("items")))

    cells = shards * islands
    tasks = max(min(cells, 4 * spark.sparkContext.defaultParallelism), cells // 64)
    no_one = F.array().cast("array<array<int>>")
    found = dealt.select("shard", F.array().cast("array<struct<island:int,bins:array<int>>>").alias("elites"))
    lengths = dealt.select("shard", F.transform("items", lambda i: i["length"].cast("int")).alias("lengths"))
    for epoch in range(epochs):
        # Each island keeps its own best individual and receives its neighbour's.
        received = F.transform(
            F.filter("elites", lambda e: (e["island"] == F.col("island"))
                     | (e["island"] == F.pmod(F.col("island") + 1, F.lit(islands)))),
            lambda e: e["bins"])
        arrived = (found.join(lengths, "shard")
                   .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
                   .select("shard", "island", "lengths",
                           (received if epoch else no_one).alias("newcomers"))
                   .repartition(tasks, "shard", "island"))
        evolved = saved(_epoch(arrived, size, epoch, islands))
        found = evolved.groupBy("shard").agg(F.collect_list(F.struct("island", "bins")).alias("elites"))

    best = evolved.groupBy("shard").agg(
        F.max_by(F.struct("bins", "offsets"), F.struct("rank", "island")).alias("best"))
    packed = (dealt.join(best, "shard")
              .select("shard", F.explode(F.arrays_zip("items", F.col("best.bins").alias("bins"),
                                                      F.col("best.offsets").alias("offsets"))).alias("p"))
              # Negative numbers, so as not to meet those of full pieces.
              .select(*[F.col(f"p.items.{c}").alias(c)
                        for c in ("doc_id", "piece", "start", "length", "ids_crc32")],
                      (-1 - F.col("shard") * 2 * SHARD_PIECES - F.col("p.bins")).alias("sequence_id"),
                      F.col("p.offsets").cast("long").alias("offset")))
    return alone.unionByName(packed)


def packed_documents(spark, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 byte-level tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
