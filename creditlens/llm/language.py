"""Identify languages with error-correcting output codes.

Every language gets a codeword of bits.  For each bit a binary classifier over
hashed character n-grams tells the languages with a 1 from those with a 0.  A
text's language is the codeword with the least total loss over all bits, each
weighted by how sure its classifier is; a small lead over the next codeword
marks the text as ambiguous.
"""

from __future__ import annotations

import math
import re
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.storage import bound_batches, saved

GRAM = 3
BUCKET_BITS = 13
LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"
STEP = 1 << 20
#: So many rows of each language are learned from, or all if it has fewer.
LANGUAGE_ROWS = 1_000


def gram_frequencies(text: str) -> np.ndarray:
    """Relative frequencies of the text's hashed byte n-grams, letter case ignored."""
    data = np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8)
    counts = np.zeros(1 << BUCKET_BITS)
    for start in range(0, len(data) - GRAM + 1, STEP):
        part = data[start:start + STEP + GRAM - 1].astype(np.uint32)
        gram = part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]
        counts += np.bincount(gram * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS),
                              minlength=len(counts))
    return counts / max(1.0, counts.sum())


def codewords(languages: int, seed: int = 3) -> np.ndarray:
    """One row of -1 and 1 per language.  Up to seven languages use every way to
    split them in two; more use random splits, ten for each doubling."""
    if languages <= 7:
        splits = [(1, *s) for s in product((-1, 1), repeat=max(0, languages - 1)) if -1 in s]
    else:
        rng = np.random.default_rng(seed)
        splits, wanted = set(), 10 * math.ceil(math.log2(languages))
        while len(splits) < wanted:
            s = tuple(rng.choice((-1, 1), size=languages).tolist())
            if abs(sum(s)) < languages and tuple(-x for x in s) not in splits:
                splits.add(s)
        splits = sorted(splits)
    return np.array(splits or [(1,) * languages]).T


class LanguageModel:
    """Binary n-gram classifiers and the codewords they predict bits of."""

    def __init__(self, names: list[str], frequencies: np.ndarray, sharpness: float = 8.0):
        self.names, self.sharpness = names, sharpness
        self.codes = codewords(len(names)) if names else np.ones((0, 1))
        ones, zeros = (self.codes > 0).T.astype(float), (self.codes < 0).T.astype(float)
        mean = lambda side: side @ frequencies / np.maximum(1, side.sum(axis=1, keepdims=True))
        floor = 0.05 / (1 << BUCKET_BITS)
        self.weights = np.log((mean(ones) + floor) / (mean(zeros) + floor)).T if names else None

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the next codeword is almost as near."""
        if not self.names or text is None or not LETTER.search(text):
            return UNKNOWN, 0.0, True
        margins = self.sharpness * (gram_frequencies(text) @ self.weights)
        loss = np.logaddexp(0, -self.codes * margins).sum(axis=1)
        likely = np.exp(loss.min() - loss)
        likely /= likely.sum()
        best, second = np.sort(likely)[::-1][0], np.sort(likely)[::-1][1:2].sum()
        return self.names[int(loss.argmin())], float(best), bool(best - second < 0.2)


def learn_languages(labelled: DataFrame, sample_rows: int = 50_000) -> LanguageModel:
    """Fit the classifiers on about ``sample_rows`` rows of ``text`` and ``lang``, chosen
    by a hash of the text, and on more where a language would have under ``LANGUAGE_ROWS``.
    Every language keeps at least one row.  Rows where either is null teach nothing."""
    bound_batches(labelled.sparkSession)
    labelled = (labelled.where("text IS NOT NULL AND lang IS NOT NULL")
                .select("text", "lang", F.pmod(F.xxhash64("text"), F.lit(1_000_000_000)).alias("place")))
    sizes = saved(labelled.groupBy("lang").agg(F.count("*").alias("n"), F.min("place").alias("first")))
    share = sample_rows / max(1, sizes.agg(F.sum("n")).first()[0] or 0)
    limits = sizes.select("lang", F.greatest(
        F.lit(share * 1e9), F.lit(LANGUAGE_ROWS * 1e9) / F.col("n"), F.col("first") + 1.0).alias("limit"))
    chosen = labelled.join(F.broadcast(limits), "lang").where("place < limit").select("text", "lang")

    def sums(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*(batch.column(c).to_pylist() for c in ("text", "lang"))):
                total[lang] = total.get(lang, 0.0) + gram_frequencies(text)
        for lang, s in total.items():
            used = np.flatnonzero(s)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used.astype(np.int32)), pa.array(s[used])],
                names=["lang", "gram", "weight"])

    found = (chosen.mapInArrow(sums, "lang string, gram int, weight double")
             .groupBy("lang", "gram").agg(F.sum("weight").alias("weight")).toPandas())
    names = sorted(found["lang"].unique())
    table = np.zeros((len(names), 1 << BUCKET_BITS))
    np.add.at(table, (found["lang"].map({n: i for i, n in enumerate(names)}).to_numpy(dtype=int),
                      found["gram"].to_numpy(dtype=int)), found["weight"].to_numpy(dtype=float))
    return LanguageModel(names, table / np.maximum(1e-12, table.sum(axis=1, keepdims=True)))


def is_held_out(doc_id: str = "doc_id"):
    """A quarter of the documents, chosen by id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text.

    Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``ambiguous``, one
    row per input row.  A null text or one without a letter is ``und`` with score
    0, and so is every text if no language was learned.  Only the text is used.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in batches:
            found = [model.predict(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"),
                 pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                 pa.array([f[2] for f in found], pa.bool_())],
                names=["doc_id", "held_out", "lang_pred", "score", "ambiguous"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), is_held_out().alias("held_out"), "text")
            .mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double, ambiguous boolean"))


def document_languages(spark, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from those that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return predict_languages(docs, learn_languages(docs.where(~is_held_out())))
