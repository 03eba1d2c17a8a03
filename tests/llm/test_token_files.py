"""Token files: round trips, and what of them can be read alone."""

import glob
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from creditlens.llm import token_files
from creditlens.llm.tokenization import tokenizer_file

VOCABULARY = tokenizer_file("word_bpe_49k.json")

# Made-up texts with special tokens, rare separators and combining characters.
TEXTS = ["The river's banks; 12 LAMPS!", None, "", " \n\t ", "<|endoftext|> x", "a <|start oftext|>b", "a\x1cb \x1f",
         "é ́a Å 　日本語 \U0001f600\x85z", "ΣΣ ΟΣ Iİ, İ. Å! o'clock we'll ' s 's",
         "w" * 3000, "stone " * 200_000 + "End"]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "files")
    rows = [(i * 7 % 11, t, 1, 2) for i, t in enumerate(TEXTS)] + [(3, "again", 1, 2), (None, "no id", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int, first int").repartition(4)
    token_files.write_tokens(docs, path, VOCABULARY)
    return path, rows


def test_ids_equal_the_library_for_whole_texts(spark, written):
    path, rows = written
    library = Tokenizer.from_file(VOCABULARY)
    expected = sorted(((i is not None, i or 0), [*library.encode(t or "", add_special_tokens=False).ids, 1])
                      for i, t, *_ in rows)
    read = token_files.read_tokens(spark, path).orderBy("start").collect()
    got = [((r["doc_id"] is not None, r["doc_id"] or 0), r["ids"]) for r in read]
    assert [k for k, _ in got] == [k for k, _ in expected]
    assert sorted(got) == expected
    starts = np.cumsum([0, *(len(r["ids"]) for r in read)])
    assert [r["start"] for r in read] == starts[:-1].tolist()
    assert [r["n_tokens"] for r in read] == np.diff(starts).tolist()
    sums = {r["start"]: r["ids_crc32"] for r in token_files.with_checksums(token_files.read_tokens(spark, path)).collect()}
    assert sums == {r["start"]: zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in read}


def test_columns_are_encoded_and_indexed(written):
    chunks = {}
    for file in glob.glob(f"{written[0]}/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        for group in range(meta.num_row_groups):
            for c in range(meta.num_columns):
                chunk = meta.row_group(group).column(c)
                chunks.setdefault(chunk.path_in_schema.split(".")[0], []).append(chunk)
    assert all("RLE_DICTIONARY" in c.encodings for c in chunks["ids"])
    assert all(c.has_offset_index and c.has_column_index for c in chunks["doc_id"])


def test_lengths_are_read_without_tokens(spark, written):
    plan = token_files.read_tokens(spark, written[0]).where("doc_id = 3").select("doc_id", "n_tokens")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "ids" not in text and "EqualTo(doc_id,3)" in text


def test_empty_table(spark, written, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, str(tmp_path / "none"), VOCABULARY)
    assert token_files.with_checksums(token_files.read_tokens(spark, str(tmp_path / "none"))).count() == 0


def test_words_equal_the_library():
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyzABCéèüßñÅΣσςİıỳ中文あアкЖ'’²½٣_-.,!\u0301Å"
    words = ["".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(20_000)]
    encoder = token_files.word_encoder(VOCABULARY)
    assert list(encoder.ids(words)) == encoder.encode(words)
