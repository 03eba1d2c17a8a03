"""Tokenize whole texts quickly: each distinct word is encoded once per worker.

Neither vocabulary kind handled here ever merges across a single space between
two visible characters, so a text's tokens are those of its words, each with
the space before it.  Words met before come from a bounded cache; the new ones
of a group of texts are encoded together.  A text with runs of white space is
encoded as it is, cut at safe spaces only when it is long.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.storage import bound_batches

#: Piece vocabularies write a space as this character and read it as one.
PIECE_SPACE = "\u2581"
SAFE_SPACE = re.compile(rf"(?<=[^\s{PIECE_SPACE}]) (?=[^\s{PIECE_SPACE}])")
CACHED_WORDS = 400_000
LONG_TEXT = 1 << 16
GROUP_BYTES = 1 << 20

#: How the byte-level vocabulary splits a text before merging.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabulary files write for each byte: itself if
    printable in Latin-1, else the next free one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _byte_level_encoder(path: str) -> Callable[[list[str]], list[np.ndarray]]:
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
        raise ValueError(f"{path} is not a plain byte-level vocabulary")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                                 special_tokens=special)
    return lambda texts: [encoding.encode_to_numpy(t, allowed_special="all") for t in texts]


def _piece_encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda texts: model.encode(texts, num_threads=1)


def _is_space(character: str) -> bool:
    return character.isspace() or character == PIECE_SPACE


class TextEncoder:
    """Encodes texts word by word; ``keep`` says what is kept of a word's ids."""

    def __init__(self, path: str, keep: Callable[[list[int]], object]):
        pieces = path.endswith(".model")
        self.encode = _piece_encoder(path) if pieces else _byte_level_encoder(path)
        # A piece vocabulary puts a space before every text itself.
        self.space = "" if pieces else " "
        self.keep = keep
        self.known: dict[str, object] = {}

    def _learn(self, words: Iterable[str]) -> None:
        safe = []
        for w in words:
            if not w or _is_space(w[0]) or _is_space(w[-1]):
                self.known[w] = None
            else:
                safe.append(w)
        for w, ids in zip(safe, self.encode([self.space + w for w in safe])):
            self.known[w] = self.keep(ids)

    def whole(self, text: str) -> list[object]:
        """The kept values of a text encoded as it is, cut at safe spaces every LONG_TEXT characters."""
        parts, start = [], 0
        while len(text) - start > LONG_TEXT and (cut := SAFE_SPACE.search(text, start + LONG_TEXT)):
            parts.append(text[start:cut.start()])
            start = cut.end()
        parts.append(text[start:])
        return [self.keep(ids) for ids in self.encode([parts[0], *(self.space + p for p in parts[1:])])]

    def values(self, texts: list[str]) -> Iterator[list[object]]:
        """For each text the kept values of its parts, in order."""
        split = [t.split(" ") for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self._learn(set().union(*(w[1:] for w in split)).difference(self.known))
        known = self.known
        firsts = self.encode([w[0] for w in split])
        for text, words, first in zip(texts, split, firsts):
            rest = [known[w] for w in words[1:]]
            if None in rest or (rest and (not words[0] or _is_space(words[0][-1]))):
                yield self.whole(text)
            else:
                yield [self.keep(first), *rest]


def balanced_groups(texts: Iterable[str], size: int = GROUP_BYTES) -> Iterator[list[str]]:
    """Consecutive texts in groups of about ``size`` characters."""
    group, held = [], 0
    for t in texts:
        group.append(t)
        held += len(t)
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 4096) -> DataFrame:
    """Token counts of every whole text.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` (no begin, end or
    added special tokens) and ``over_limit`` (more than ``limit`` tokens), one
    row per input row, repeats and null ids included.  A null text counts as
    empty: 0 bytes, 0 tokens.  Other columns are ignored.
    """
    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    bound_batches(docs.sparkSession)

    def count(batches):
        encoder = TextEncoder(tokenizer, keep=len)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            tokens = [sum(v) for g in balanced_groups(texts) for v in encoder.values(g)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64()),
                 pa.array(np.asarray(tokens, dtype=np.int64) > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                        F.octet_length(text).cast("long").alias("n_bytes"))
            .mapInArrow(count, schema))


def document_token_counts(spark, data_dir: str) -> DataFrame:
    """Token counts of all documents under the 32k piece vocabulary."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
