"""Find test items inside documents by size-partitioned MinHash containment search.

An item is contained in a document if most of its word shingles occur there,
however long the document is.  Items are partitioned by their number of
shingles.  Each partition keeps for every item the smallest shingle hashes: one
more than may be missing from a match, so that a document that contains the item
holds at least one of them.  Documents that do are candidates, whose exact
containment is then computed.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.storage import saved

SHINGLE = 5
CONTAINMENT = 0.8
#: Tables that hold at most so many hashes or ids are sent to every executor.
BROADCAST_VALUES = 2_000_000


def words_of(text: str) -> Column:
    """A text's words, letter case and punctuation ignored."""
    return F.array_remove(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(text: str, shingle: int = SHINGLE, short: bool = False) -> Column:
    """Hashes of a text's word shingles.

    Null, or a text with fewer words than a shingle, gives an empty array; with ``short``
    all words of such a text are one shingle.
    """
    none = F.array().cast("array<long>")
    whole = lambda w: F.when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(none) if short else none
    word_hashes = F.transform(words_of(text), lambda w: F.xxhash64(w))
    # One expression reads the array of words once for all its shingles.
    return F.coalesce(F.element_at(F.transform(
        F.array(word_hashes),
        lambda w: F.when(F.size(w) >= shingle, F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(w) - (shingle - 1), F.lit(1))),
            lambda i: F.xxhash64(F.slice(w, i, shingle)))).otherwise(whole(w))), 1), none)


def document_hashes(items: DataFrame) -> Column:
    """Hashes of a document's shingles of each length that the items have: five words, and
    fewer where an item has no more."""
    lengths = items.select(F.least(F.size(words_of("text")), F.lit(SHINGLE)).alias("n")).where("n > 0").distinct()
    return F.concat(*[shingle_hashes("text", n) for n in sorted({SHINGLE, *(r["n"] for r in lengths.collect())})])


def small(df: DataFrame, values: str = "1") -> DataFrame:
    """``df`` marked for broadcast if it is small enough to be; else joins shuffle it.

    ``values`` says how many a row holds.
    """
    held = df.agg(F.sum(F.expr(values))).first()[0] or 0
    return F.broadcast(df) if held <= BROADCAST_VALUES else df


def item_sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``item_id``, its distinct ``shingles``, and as ``sketch`` its smallest hashes.

    A partition holds items of n to 2n - 1 shingles and sizes its sketches for the largest.
    """
    sized = (items.select(F.col("item_id"), F.array_distinct(shingle_hashes("text", short=True)).alias("shingles"))
             .where(F.size("shingles") > 0)
             .withColumn("partition", F.floor(F.log2(F.size("shingles") + 0.5)).cast("int")))
    largest = F.pow(F.lit(2.0), F.col("partition") + 1) - 1
    may_miss = F.floor(largest * (1 - containment) + 1e-9).cast("int")
    return sized.withColumn("sketch", F.slice(F.sort_array("shingles"), F.lit(1), may_miss + 1))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of documents and the items they contain.

    Returns ``doc_id``, ``text_hash``, ``item_id`` and ``containment``, the share of the
    item's distinct five-word shingles that the document has, where it is at least
    ``containment``: one row for each pair, repeated rows included once.  An item of
    fewer words must occur as a whole.  Null texts, and items without an id or words,
    match nothing; empty tables give an empty result.
    """
    hashes = document_hashes(items)
    sketches = saved(item_sketches(items, containment).dropDuplicates(["item_id", "shingles"]))
    wanted = sketches.select("item_id", F.explode("sketch").alias("hash")).distinct()
    # Whether a text contains an item depends on the text only, so copies are searched as one candidate.
    candidates = saved(
        docs.select(F.xxhash64("text").alias("text_hash"), F.explode(hashes).alias("hash"))
        .join(small(wanted), "hash").select("text_hash", "item_id").distinct())
    texts = docs.select(F.col("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    found = F.size(F.array_intersect("shingles", "doc_shingles")) / F.size("shingles")
    by_text = candidates.groupBy("text_hash").agg(F.collect_set("item_id").alias("item_ids"))
    return (texts.join(small(by_text, "1 + size(item_ids)"), "text_hash")
            .select("doc_id", "text_hash", hashes.alias("doc_shingles"),
                    F.explode("item_ids").alias("item_id"))
            .join(small(sketches.select("item_id", "shingles"), "1 + size(shingles)"), "item_id")
            .withColumn("containment", found).where(F.col("containment") >= containment)
            .groupBy("doc_id", "text_hash", "item_id").agg(F.max("containment").alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents that contain no item, with all their columns."""
    leaked = saved(contained_items(docs, items, containment).select("text_hash").distinct())
    return (docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
            .join(small(leaked), "text_hash", "left_anti").select("row.*"))


def contaminated_documents(spark, data_dir: str) -> DataFrame:
    """All documents that contain benchmark items, with the items and how much of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return contained_items(docs, items).select("doc_id", "item_id", "containment")
