"""Each operator against a plain version of itself, on small tables with odd rows."""

import hashlib
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from creditlens.llm import (
    decontamination,
    language,
    packing,
    page_text,
    quality,
    repeated_text,
    sharding,
    simhash,
    tokenization,
    topk,
)

WORDS = ["river", "stone", "walks", "under", "bright", "morning", "quiet", "market", "seven", "lamps",
         "carry", "yellow", "paper", "across", "winter", "fields", "slowly", "again", "before", "night"]
#: Names that operators use inside must not matter in a table.
EXTRA = "row string, spans int, doc_key long, text_hash long, key double"


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] for i in rng.integers(0, len(WORDS), words))


def rows() -> list[tuple]:
    """Made-up documents: copies, near copies, a shared passage, nulls, empty and long texts."""
    shared = prose(1, 90)
    texts = [prose(i, 40 + i) for i in range(10, 30)]
    texts += [f"{prose(40 + i, 30)} {shared} {prose(60 + i, 30)}" for i in range(4)]
    texts += [texts[0]] * 3 + [texts[1] + " end", None, "", "   ", "\n\t ", "a  b   c ", "!!! 123", "é́ ñ 日本語 😀",
                               "Thor " * 300, prose(99, 6000), "<|endoftext|> x", "▁ a ▁b c▁ d"]
    out = [(i, t, "en") for i, t in enumerate(texts)]
    return [*out, out[5], (None, texts[6], None), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return (spark.createDataFrame(rows(), "doc_id long, text string, lang string").repartition(5)
            .selectExpr("*", *[f"CAST(NULL AS {t}) AS {n}" for n, t in (c.split() for c in EXTRA.split(", "))])
            .cache())


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < -1")


def collected(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_token_counts_are_those_of_the_library(docs, nothing):
    import sentencepiece
    path = tokenization.tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    want = sorted(((i, len((t or "").encode()), len(model.encode(t or "")), len(model.encode(t or "")) > 4096)
                   for i, t, _ in rows()), key=str)
    columns = ("doc_id", "n_bytes", "n_tokens", "over_limit")
    assert collected(tokenization.count_tokens(docs, path), *columns) == want
    assert tokenization.count_tokens(nothing, path).count() == 0


def test_packing_keeps_all_tokens_in_few_sequences(docs, nothing):
    from tokenizers import Tokenizer
    path = tokenization.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path).toPandas()
    want = Counter()
    for i, t, _ in rows():
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        starts = packing.cut_points(len(ids), 2048)
        for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            want[str(i), n, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    got = Counter((str(None if r.doc_id != r.doc_id else int(r.doc_id)), r.piece, r.start, r.length, r.ids_crc32)
                  for r in pieces.itertuples())
    assert got == want
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert s["length"].sum() <= 2048 and (s["offset"] == s["length"].cumsum() - s["length"]).all()
    assert pieces["sequence_id"].nunique() <= -(-pieces["length"].sum() // 2048) + 1
    assert packing.pack_documents(nothing, path).count() == 0


def test_crossover_keeps_every_piece_once():
    lengths = np.random.default_rng(2).integers(1, 100, 200).tolist()
    rng = packing.random.Random(1)
    one, other = (packing.first_individual(lengths, 100, rng, j) for j in (0, 0.5))
    child = packing.crossover(one, other, lengths, 100, rng)
    assert sorted(p for b in child for p in b) == list(range(200))
    assert all(packing.room_left(b, lengths, 100) >= 0 for b in child)


def test_shards_are_equal_and_gapless_also_with_one_hot_key(spark, docs, nothing):
    hot = docs.select(F.lit(7).alias("doc_id"), "text").unionByName(docs.select("doc_id", "text"))
    for table in (docs, hot):
        shards = defaultdict(list)
        for r in sharding.assign_shards(table).collect():
            shards[r["shard"]].append(r["slot"])
        assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert sharding.assign_shards(nothing).count() == 0


def test_most_keys_stay_when_a_shard_is_added():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 4000)

    def owner(shards: int) -> list[int]:
        points, owners = sharding.ring_points(shards, 64)
        return [owners[i % len(owners)] for i in np.searchsorted(points, keys)]

    moved = [(a, b) for a, b in zip(owner(8), owner(9)) if a != b]
    assert len(moved) < 0.2 * len(keys) and all(b == 8 for _, b in moved)


def test_languages_of_held_out_texts(spark, docs, nothing, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.learn_languages(table.where(~language.is_held_out()))
    found = language.predict_languages(table, model).join(table, "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = {r["doc_id"]: r for r in language.predict_languages(docs, model).collect()}
    unclear = [i for i, t, _ in rows() if i is not None and (t is None or not any(c.isalpha() for c in t))]
    assert unclear and all((odd[i]["lang_pred"], odd[i]["score"]) == ("und", 0.0) for i in unclear)
    untaught = language.predict_languages(docs, language.learn_languages(nothing))
    assert {r["lang_pred"] for r in untaught.collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    common = spark.range(20_000).selectExpr("concat('the common words ', id) AS text", "'en' AS lang")
    rare = spark.createDataFrame([("ein seltener Satz", "de")] * 3 + [(f"une phrase rare {i}", "fr") for i in range(5)],
                                 "text string, lang string")
    assert language.learn_languages(common.union(rare), sample_rows=10).names == ["de", "en", "fr"]
    copies = spark.range(20_000).selectExpr("'ein Satz, oft kopiert' AS text", "'de' AS lang")
    assert language.learn_languages(common.union(copies), sample_rows=10).names == ["de", "en"]


def test_codewords_differ():
    for n in (2, 4, 7, 30):
        codes = language.codewords(n)
        assert len({tuple(c) for c in codes}) == n and (abs(codes.sum(axis=0)) < n).all()


def test_resampling_keeps_good_text(spark, docs, nothing, sf001):
    table, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    kept = quality.resample(table, labels).select("doc_id", F.lit(1).alias("kept"))
    by_label = {r["quality"]: r["kept"] for r in labels.join(kept, "doc_id", "left").groupBy("quality")
                .agg(F.avg(F.coalesce("kept", F.lit(0))).alias("kept")).collect()}
    assert by_label[1] > 0.95 and by_label[0] < 0.1
    assert quality.resample(docs, labels.limit(0)).count() == docs.count()
    assert quality.resample(nothing, labels).count() == 0
    assert quality.resample(docs, labels, keep_share=0.5).columns == docs.columns


def test_the_cut_divides_fine_from_poor_documents():
    def cut(weights, fine):
        return quality.least_fine_weight(np.array(weights, dtype=float), np.array(fine, dtype=bool))
    assert cut([4, 1, 3, 2], [1, 0, 1, 0]) == 2.5
    assert cut([1, 1, 3], [0, 1, 1]) == -np.inf  # equal weights are never divided
    assert cut([1, 2], [0, 0]) == np.inf
    assert cut([], []) == -np.inf


def test_nth_largest_with_ties(spark):
    values = [*np.random.default_rng(3).normal(size=500).tolist(), *[0.25] * 300, -1e9, 1e9]
    keys = spark.createDataFrame([(v,) for v in values], "v double")
    for n in (1, 2, 150, 350, 802):
        assert quality.nth_largest(keys, "v", n) == sorted(values, reverse=True)[n - 1]


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs, nothing):
    found = simhash.near_duplicates(docs).collect()
    prints = {t: plain_fingerprint(t or "") for _, t, _ in rows()}
    want = sorted((str(i), prints[t]) for i, t, _ in rows())
    assert sorted((str(r["doc_id"]), r["fingerprint"] % 2**64) for r in found) == want
    group = {p: {p} for p in prints.values()}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[a]:
                    group[p] = group[a]
    smallest = {p: min((i for i, t, _ in rows() if i is not None and prints[t] in g), default=None)
                for p, g in group.items()}
    assert all(r["component_id"] == smallest[r["fingerprint"] % 2**64] for r in found)
    one_each = simhash.drop_near_duplicates(docs)
    assert one_each.count() == len({id(g) for g in group.values()}) and one_each.columns == docs.columns
    assert simhash.near_duplicates(nothing).count() == simhash.drop_near_duplicates(nothing).count() == 0


def test_vantage_trees_lose_no_close_pair():
    rng = np.random.default_rng(4)
    values = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    values[1500:] = values[:1500] ^ (np.uint64(1) << rng.integers(0, 64, 1500).astype(np.uint64))
    for half in (0, 32):
        keys = (values >> np.uint64(half)) & np.uint64(0xFFFFFFFF)
        root = simhash.link_shard(values, keys, np.ones(3000, dtype=bool), 3)
        near = np.bitwise_count(keys[:1500] ^ keys[1500:]) <= 1
        assert (root[:1500] == root[1500:])[near].all()


def test_contained_items_match_brute_force(spark, docs, nothing):
    texts = [t for _, t, _ in rows() if t]
    items = [(0, " ".join(texts[2].split()[5:25])), (1, texts[3].upper()), (2, prose(77, 20)), (3, None), (4, "River!"),
             (0, " ".join(texts[2].split()[5:25])), (5, " ".join(texts[4].split()[:20]) + " not in there at all now or"),
             (6, " ".join(texts[6].split()[3:7])), (7, "four words not there"), (8, "?")]
    table = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    shingles = lambda w, n: {tuple(w[i:i + n]) for i in range(len(w) - n + 1)}
    want = {(str(d), i) for d, t, _ in rows() for i, item in items if (n := min(5, len(words(item))))
            and (s := shingles(words(item), n)) and len(s & shingles(words(t), n)) >= 0.8 * len(s)}
    assert {i for _, i in want} == {0, 1, 4, 6}
    found = decontamination.contained_items(docs, table).collect()
    assert {(str(r["doc_id"]), r["item_id"]) for r in found} == want and len(want) >= 2
    clean = decontamination.drop_contaminated(docs, table)
    leaked = {t for d, t, _ in rows() if t and str(d) in {d for d, _ in want}}
    assert sorted(str(r["doc_id"]) for r in clean.collect()) == sorted(str(d) for d, t, _ in rows() if t not in leaked)
    assert clean.columns == docs.columns
    assert decontamination.contained_items(nothing, table).count() == 0
    assert decontamination.contained_items(docs, table.limit(0)).count() == 0


def without_repeats(texts: list[bytes], n: int) -> list[tuple]:
    seen = Counter(t[i:i + n] for t in texts for i in range(len(t) - n + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, dtype=bool)
        for i in range(len(t) - n + 1):
            if seen[t[i:i + n]] > 1:
                gone[i:i + n] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("in_one_task", [20_000, 0])
def test_repeated_text_is_removed_exactly(docs, nothing, monkeypatch, in_one_task):
    monkeypatch.setattr(repeated_text, "SORTED_SEGMENTS", in_one_task)
    table = rows()
    want = sorted(((i, *r) for (i, *_), r in
                   zip(table, without_repeats([(t or "").encode() for _, t, _ in table], 400))), key=str)
    found = repeated_text.repeated_text_report(docs)
    assert collected(found, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == want
    assert any(0 < r[2] < r[1] for r in want)
    if in_one_task:
        left = repeated_text.remove_repeated_text(docs)
        assert left.columns == docs.columns and left.count() == len(table)
        assert repeated_text.repeated_text_report(nothing).count() == 0


def test_common_extensions_survive_equal_hashes():
    powers = np.zeros(20, dtype=np.uint64)  # every hash is equal
    suffixes = repeated_text.Suffixes([b"abcd", b"abxy", b"b", b""], powers)
    assert suffixes.order == [3, 0, 1, 2] and suffixes.common.tolist() == [0, 2, 0]


# Made-up pages.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Site</a></header>
<nav><ul><li><a>Home</a><li><a>News</a></ul></nav><div class="cookie-notice">We use cookies, sorry.</div>
<div class="layout"><div class="post-body"><h1>A  title</h1><p>First words, <b>bold</b>ly said. More &amp; more text.
<p>Second one, with a <a href=x>link</a> in it; and an end.<script>var a = "</p>";</script><ul><li>A point.</li></ul></div>
<aside><p>Read this too, it is long. Very long, in fact, and well written.</p></aside></div>
<div id="comments"><p>I disagree, with all of this. It is wrong, very wrong, and I say so.</p></div><footer>(c) me</footer>"""
TEXT = ("A title First words, boldly said. More & more text. Second one, with a link in it; and an end. A point.")


def test_page_text(spark):
    pages = [(1, PAGE, TEXT), (2, None, ""), (3, "", ""), (4, "no markup, at all.", "no markup, at all."),
             (5, "<p>cut o", "cut o"), (6, "<script>never closed", ""), (7, "<p>a<p", "a"), (1, PAGE, TEXT)]
    table = spark.createDataFrame([(i, "u", h, "x") for i, h, _ in pages],
                                  "page_id long, url string, html string, text string")
    want = sorted(((i, t, len(t)) for i, _, t in pages), key=str)
    assert collected(page_text.extract_pages(table), "page_id", "text", "n_chars") == want
    assert page_text.extract_pages(table.limit(0)).count() == 0


# A made-up page whose tags and names don't tell what is what.
PLAIN_PAGE = """<body><div><div>Home</div><div>News</div><div>About us</div></div><div><div class=c1><h2>The bridge</h2>
<p>It was built in stone, long ago, by people of the valley. Few remember them.<p>Short, but part of it.
<p>Carts, cattle and children crossed it daily; nobody paid, as the town had decided.</div>
<div class=c2><div>Top ten</div><div>Weather</div></div></div><div>Imprint</div></body>"""


def test_path_scores_choose_the_article(monkeypatch):
    want = ("The bridge It was built in stone, long ago, by people of the valley. Few remember them. Short, but part of "
            "it. Carts, cattle and children crossed it daily; nobody paid, as the town had decided.")
    assert page_text.main_text(PLAIN_PAGE) == want
    monkeypatch.setattr(page_text, "path_scores", lambda found: [1.0] * len(found))
    assert page_text.main_text(PLAIN_PAGE) != want


@pytest.mark.parametrize("tag", ["div", "b", "a", "p"])
def test_deep_nesting_takes_linear_time(tag):
    start = time.process_time()
    assert page_text.main_text(f"<{tag}>" * 50_000 + "Deep, down.") == "Deep, down."
    assert time.process_time() - start < 10


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.normal(size=12).round(1).tolist()) for i in range(400)]
    vectors += [(400, None), (401, [float("nan")] * 12), (402, [None] * 12), (403, [float("inf")] * 12),
                (404, [0.0] * 12), (405, vectors[7][1]), vectors[9], (406, [1.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    whole = {i: np.floor(256 * np.array([*map(np.float32, v), *[0.0] * (12 - len(v))], dtype=float)).astype(int)
             for i, v in vectors if v and None not in v and np.isfinite(v).all()}
    want = []
    for q in whole:
        if q % 4 == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
            want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    found = topk.top_k(table, F.col("vec_id") % 4 == 0)
    assert collected(found, "query_id", "rank", "vec_id", "score") == sorted(want, key=str)
    assert topk.top_k(table.limit(0), F.col("vec_id") % 4 == 0).count() == 0
    assert topk.top_k(table.where("vec_id IN (4, 5)"), F.col("vec_id") % 4 == 0).count() == 1
