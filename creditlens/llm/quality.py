"""Select documents that resemble good text by importance resampling.

Two generative models over hashed word n-grams are counted: one of all
documents, one of documents labelled good.  A document's log weight is the log
ratio of its likelihoods under them.  Adding Gumbel noise to the log weights and
keeping the largest sums draws a sample without replacement in proportion to the
weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.storage import bound_batches, saved

BUCKETS = 16_384
GROUP_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Stands for a word that repeats the one before it, whatever the word.
AGAIN = np.uint64(0x5851F42D4C957F2D)

WHITE, LETTER, DIGIT, SIGN = range(4)


def _kinds() -> np.ndarray:
    """The kind of each byte; all of a non-ASCII character counts as letters."""
    kind = np.full(256, SIGN, dtype=np.uint8)
    kind[:33] = WHITE
    kind[128:] = LETTER
    for a, b, k in (("A", "Z", LETTER), ("a", "z", LETTER), ("0", "9", DIGIT)):
        kind[ord(a):ord(b) + 1] = k
    return kind


KIND = _kinds()


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


def hashed_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the number of the text each is from.

    A word is a run of letters, of digits or of signs.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    kind = KIND[data]
    edges = np.concatenate([[0], np.flatnonzero(kind[1:] != kind[:-1]) + 1, [len(data)]])
    words = kind[edges[:-1]] != WHITE
    start, end = edges[:-1][words], edges[1:][words]
    # Differences of a running polynomial hash are the words' own hashes.
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(data)), out=running[1:])
    word = _mixed((running[end] - running[start]) * _powers(INVERSE, len(data))[start])
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, side="right")
    pair = owner[1:] == owner[:-1]
    word[1:][pair & (word[1:] == word[:-1])] = AGAIN
    pairs = _mixed(word[:-1] * BASE + word[1:])[pair]
    return ((np.concatenate([word, pairs]) % np.uint64(BUCKETS)).astype(np.int64),
            np.concatenate([owner, owner[1:][pair]]))


def _groups(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about GROUP_BYTES together, with the first one's place."""
    first, held = 0, 0
    for i, t in enumerate(texts):
        held += len(t)
        if held >= GROUP_BYTES or i == len(texts) - 1:
            yield first, texts[first:i + 1]
            first, held = i + 1, 0


def labelled_documents(labels: DataFrame, sample_rows: int) -> DataFrame:
    """About ``sample_rows`` labelled documents: ``_id``, whether their quality is ``_fine``,
    and whether they are ``_good``, that is fine and not toxic.  Where labels disagree, the
    worse one counts."""
    by_doc = saved(labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
                   .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic")))
    share = min(1.0, sample_rows / max(1, by_doc.count()))
    fine = F.col("quality") == 1
    return (by_doc.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
            .select(F.col("doc_id").alias("_id"), fine.alias("_fine"),
                    (fine & (F.coalesce("toxic", F.lit(0)) == 0)).alias("_good")))


def ngram_log_ratios(docs: DataFrame, labelled: DataFrame) -> np.ndarray:
    """Per bucket, log of its probability in good documents over that in all documents."""
    bound_batches(docs.sparkSession)

    def count(batches):
        totals = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            good = np.array(batch.column("good").to_pylist(), dtype=bool)
            for first, group in _groups(batch.column("text").to_pylist()):
                bucket, owner = hashed_ngrams(group)
                totals[0] += np.bincount(bucket, minlength=BUCKETS)
                totals[1] += np.bincount(bucket[good[first + owner]], minlength=BUCKETS)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(t[used]) for t in totals)],
                                         names=["bucket", "n_all", "n_good"])

    # The labelled documents are a sample of bounded size.
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    marked = texts.join(F.broadcast(labelled), texts["doc_id"] == labelled["_id"], "left")
    rows = (marked.select(F.col("text").cast("binary").alias("text"),
                          F.coalesce("_good", F.lit(False)).alias("good"))
            .mapInArrow(count, "bucket long, n_all long, n_good long")
            .groupBy("bucket").agg(F.sum("n_all"), F.sum("n_good")).collect())
    counts = np.ones((2, BUCKETS))
    for bucket, n_all, n_good in rows:
        counts[:, bucket] += n_all, n_good
    p = counts / counts.sum(axis=1, keepdims=True)
    return np.log(p[1] / p[0])


def log_weight(text: Column, log_ratios: np.ndarray) -> Column:
    """A text's log weight; 0 for a null text or one without words."""
    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts))
        for first, group in _groups(texts.tolist()):
            bucket, owner = hashed_ngrams(group)
            out[first:first + len(group)] = np.bincount(owner, log_ratios[bucket], minlength=len(group))
        return pd.Series(out)

    return weigh(F.coalesce(text, F.lit("")).cast("binary"))


def gumbel_key(weight: Column, seed: int, *row: Column) -> Column:
    """The log weight plus Gumbel noise that depends on the columns ``row`` only."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), *row), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return weight - F.log(-F.log(uniform))


def least_fine_weight(weights: np.ndarray, fine: np.ndarray) -> float:
    """The log weight that best divides fine documents from others; the lowest, if several do."""
    order = np.argsort(weights, kind="stable")
    weights, fine = weights[order], fine[order]
    # Errors if the first n documents are rejected, where a cut between n - 1 and n is possible.
    errors = np.concatenate([[0], np.cumsum(fine)]) + np.concatenate([np.cumsum(~fine[::-1])[::-1], [0]])
    edges = np.concatenate([[-np.inf], weights, [np.inf]])
    errors = np.where(edges[1:] > edges[:-1], errors, len(weights) + 1)
    n = int(errors.argmin())
    return float((edges[n] + edges[n + 1]) / 2) if len(weights) else -np.inf


def nth_largest(keys: DataFrame, key: str, n: int, bins: int = 4096) -> float | None:
    """The exact n-th largest value of a column, by counting ever narrower ranges."""
    if n <= 0:
        return None
    low, high = keys.agg(F.min(key), F.max(key)).first()
    while low is not None and low < high:
        width = (high - low) / bins
        place = F.least(F.floor((F.col(key) - low) / width), F.lit(bins - 1))
        found = (keys.where(F.col(key).between(low, high)).groupBy(place.alias("place"))
                 .agg(F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).collect())
        for r in sorted(found, key=lambda r: -r["place"]):
            if n <= r["n"]:
                low, high = r["low"], r["high"]
                break
            n -= r["n"]
        else:
            return low
    return low


def resample(docs: DataFrame, labels: DataFrame, keep_share: float | None = None,
             sample_rows: int = 25_000, seed: int = 11) -> DataFrame:
    """The documents drawn by importance resampling, with all their columns.

    ``keep_share`` of the rows are kept; by default as many as weigh more than the value
    that best divides labelled documents of high and low quality.  The model of good text
    and that value come from about ``sample_rows`` labelled documents, the model of raw
    text from all documents.  Rows with equal id and text are kept or rejected together.
    A null text or one without words has log weight 0.  Without labels everything is kept.
    """
    labelled = saved(labelled_documents(labels, sample_rows))
    ratios = ngram_log_ratios(docs, labelled)
    # The row as one column, so that no name of its columns can clash.
    rows = docs.select(F.struct("*").alias("row"))
    text, doc_id = F.col("row.text"), F.col("row.doc_id")
    weighed = rows.withColumn("weight", log_weight(text, ratios))
    key = gumbel_key(F.col("weight"), seed, doc_id, text)
    keys = saved(weighed.select(doc_id.alias("id"), "weight", key.alias("key")))
    if keep_share is None:
        known = keys.join(F.broadcast(labelled), keys["id"] == labelled["_id"]).groupBy("_id", "_fine").agg(
            F.max("weight").alias("weight")).toPandas()
        cut = least_fine_weight(known["weight"].to_numpy(dtype=float), known["_fine"].to_numpy(dtype=bool))
        wanted = keys.where(F.col("weight") > cut).count()
    else:
        wanted = round(keep_share * keys.count())
    least = nth_largest(keys, "key", wanted)
    # Scoring again costs less than storing all texts with their scores.
    return weighed.where(key >= least if least is not None else F.lit(False)).select("row.*")


def resampled_documents(spark, data_dir: str) -> DataFrame:
    """Documents that resampling towards good text keeps: id, source and language."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return resample(docs, labels).select("doc_id", "source", "lang")
