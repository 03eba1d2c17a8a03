"""A corpus as token ids in Parquet files that can be read in part.

Documents lie in the files by ascending id.  The ids are a list column with a
dictionary for each row group; ids of documents, places and lengths are delta
encoded where a dictionary does not pay.  Row groups and pages have a set size
and every page is indexed, so a reader of lengths leaves the tokens alone, and a
filter on ``doc_id`` reads only the pages that can hold those documents.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.storage import bound_batches
from creditlens.llm.tokenization import byte_letters, tokenizer_file
from creditlens.session import fresh_dir

END_OF_DOCUMENT = 1
WORD_END = b"\x01"
CACHED_CHARACTERS = 1 << 22
WINDOW = 1 << 20

#: Texts with these are encoded as they are: special tokens may span white space, and
#: U+001C to U+001F separate words for Python but not for the vocabulary.
WHOLE = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")
SPACE = re.compile("[ \n]")

#: Marks that end many words and are tokens of their own after a letter or digit.
STOPS = ",.;:!?"


class WordEncoder:
    """Ids of texts under a vocabulary that drops white space and never merges across it.

    A text's ids are then those of its words, and each distinct word is encoded once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = letter_encoder(path)
        self.known: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit integers, straight from the library."""
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        known, split, whole = self.known, [], set()
        for w in words:
            if w[-1] in STOPS and (stem := w.rstrip(STOPS)) and stem[-1].lower().isalnum():
                split.append((w, stem, w[len(stem):]))
                whole.update(split[-1][1:])
            else:
                whole.add(w)
        new = list(whole.difference(known))
        self.held += sum(map(len, new)) + sum(map(len, words))
        others = []
        for w in new:
            lower = w.lower()
            # Letters alone are one token string, if neither composing nor lowering adds marks.
            if lower.isalpha() and (w.isascii() or "\u03a3" not in w and is_normalized("NFC", w)):
                known[w] = self.letters(lower)
            else:
                others.append(w)
        known.update(zip(others, self.encode(others)))
        for w, stem, stops in split:
            known[w] = known[stem] + known[stops]

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        for text, parts in zip(texts, self._in_windows(texts)):
            yield b"".join(parts) if parts is not None else self.encode([text])[0]

    def _in_windows(self, texts: list[str]) -> Iterator[list[bytes] | None]:
        """Per text the ids of its words; none for a text to be encoded as it is."""
        waiting: list[list[str] | None] = []
        held = 0
        for text in texts:
            if any(mark in text for mark in WHOLE):
                waiting.append(None)
                continue
            if len(text) > WINDOW:
                yield from self._looked_up(waiting)
                waiting, held = [], 0
                yield [ids for words in long_text_words(text) for ids in self._looked_up([words])[0]]
                continue
            waiting.append(text.split())
            held += len(text)
            if held > WINDOW:
                yield from self._looked_up(waiting)
                waiting, held = [], 0
        yield from self._looked_up(waiting)

    def _looked_up(self, texts: list[list[str] | None]) -> list[list[bytes] | None]:
        if self.held > CACHED_CHARACTERS:
            self.known.clear()
            self.held = 0
        self._learn(set().union(*filter(None, texts)).difference(self.known))
        known = self.known
        return [None if words is None else [known[w] for w in words] for words in texts]


def letter_encoder(path: str) -> Callable[[str], bytes]:
    """The ids of one lower-case word of letters, as 32-bit integers.

    The vocabulary marks the end of words.  With a byte for the mark that no letter has, it
    is a table of byte strings by rank, which ``tiktoken`` merges faster than the library.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    end, special = spec["model"]["end_of_word_suffix"], {t["content"] for t in spec["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token.removesuffix(end)) + WORD_END * token.endswith(end): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    mark = WORD_END.decode()
    return lambda word: array("I", encoding.encode_ordinary(word + mark)).tobytes()


def long_text_words(text: str) -> Iterator[list[str]]:
    """The words of a text, from about a window at a time."""
    start = 0
    while len(text) - start > WINDOW and (space := SPACE.search(text, start + WINDOW)):
        yield text[start:space.start()].split()
        start = space.end()
    yield text[start:].split()


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder, which keeps the words it met in earlier tasks."""
    return WordEncoder(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_OF_DOCUMENT,
                 row_group_bytes: int = 64 << 20, page_bytes: int = 256 << 10) -> None:
    """Encode every whole text, end it with ``end_id`` and write all ids under ``path``.

    A null text is empty and gives its end alone.  Repeated rows are all written; rows of
    equal ids keep their order, null ids come first.  An empty table gives files without
    rows.  Columns but ``doc_id`` and ``text`` are left out.
    """
    bound_batches(docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches):
        encoder, first = word_encoder(tokenizer), 0
        for batch in batches:
            encoded = [ids + end for ids in encoder.ids(batch.column("text").to_pylist())]
            lengths = np.array([len(e) // 4 for e in encoded], dtype=np.int64)
            stops = np.cumsum(lengths)
            values = pa.array(np.frombuffer(b"".join(encoded), dtype="<i4"))
            offsets = pa.array(np.concatenate([[0], stops]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(first + stops - lengths), pa.array(lengths),
                 pa.ListArray.from_arrays(offsets, values)], names=["doc_id", "first", "n_tokens", "ids"])
            first += int(stops[-1]) if len(stops) else 0

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                           F.monotonically_increasing_id().alias("row"))
               .repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row"))
    (ordered.select("doc_id", "text")
     .mapInArrow(encode, "doc_id long, first long, n_tokens long, ids array<int>")
     .withColumn("file", F.spark_partition_id())
     .write.option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .option("parquet.writer.version", "v2").option("parquet.enable.dictionary", "true")
     .option("maxRecordsPerFile", 0).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (its end included) and ``ids``.

    Only the selected columns are read.  ``start`` adds the lengths of earlier files,
    which come from one row per file.
    """
    tokens = spark.read.parquet(path)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (tokens.groupBy("file").agg(F.max(F.col("first") + F.col("n_tokens")).alias("total"))
             .select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")))
    return tokens.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("base") + F.col("first")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32`` in place of ``ids``: the CRC-32 of the ids as
    little-endian 32-bit integers."""
    def check(batches):
        for batch in batches:
            ids = batch.column("ids")
            data = memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B")
            at = (4 * ids.offsets.to_numpy().astype(np.int64)).tolist()
            sums = pa.array([zlib.crc32(data[a:b]) for a, b in zip(at, at[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("doc_id", "start", "n_tokens")], sums],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark, data_dir: str) -> DataFrame:
    """All documents written as ids of the 49k word vocabulary and read back."""
    path = fresh_dir(spark, "token-files")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_file("word_bpe_49k.json"))
    return with_checksums(read_tokens(spark, path))
