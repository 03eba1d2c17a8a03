"""Stages of the corpus pipeline on small tables."""

import numpy as np

import corpus_pipeline


def made_up_words(seed: int, count: int, letters: int = 4) -> str:
    """Random words, made up for the test."""
    drawn = np.random.default_rng(seed).integers(97, 123, (count, letters), dtype=np.uint8)
    return " ".join(bytes(w).decode() for w in drawn)


def test_passages_of_over_50_words_are_cut(spark):
    around = [made_up_words(i, 80) for i in range(10)]
    passage, short, tiny = made_up_words(20, 51), made_up_words(21, 50), made_up_words(22, 51, 2)
    wide, unspaced = made_up_words(23, 30, 20), made_up_words(24, 1, 900)
    shared = [passage, short, tiny, wide, unspaced]
    texts = [f"{around[i]} {shared[i // 2]}\n{around[i][::-1]}" for i in range(10)]
    texts[1] = texts[1].replace(passage, passage.replace(" ", "\n", 3))
    docs = spark.createDataFrame([*enumerate(texts), (90, None), (91, "")], "doc_id long, text string")
    docs = docs.selectExpr("*", "CAST(length(text) AS long) AS n_chars")
    found = {r["doc_id"]: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert len(found) == len(texts) + 2 and found[90]["text"] is None and found[91]["text"] == ""
    for i, text in enumerate(texts):
        rest = text if shared[i // 2] == short else f"{around[i]} {around[i][::-1]}"
        assert "".join(found[i]["text"].split()) == "".join(rest.split())
        assert found[i]["n_chars"] == len(found[i]["text"])
