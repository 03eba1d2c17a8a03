import itertools
import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.functions import treeshap
from creditlens.operators import trees
from creditlens.plans import scoring_jobs as sc
from tests.compare import assert_same

NODE_COLUMNS = "tree_id int, node_id int, feature string, threshold double, left_child int, " \
               "right_child int, default_left boolean, cover double, leaf_value double"

# A two-tree ensemble worked by hand: base -2.25; for ext_source_2 = 0.1,
# ext_source_3 = 0.1 and a raw price of 100,000 the margin is -0.3.
FROZEN = [
    (0, 0, "ext_source_2", 0.3, 1, 4, True, 100.0, None),
    (0, 1, "ext_source_3", 0.25, 2, 3, True, 40.0, None),
    (0, 2, None, None, None, None, None, 10.0, 0.0),
    (0, 3, None, None, None, None, None, 30.0, -1.5),
    (0, 4, None, None, None, None, None, 60.0, -3.0),
    (1, 0, "amt_goods_price", 12.0, 1, 2, True, 100.0, None),
    (1, 1, None, None, None, None, None, 40.0, -0.3),
    (1, 2, None, None, None, None, None, 60.0, 0.2),
]


def _ensemble(spark, rows):
    return trees.load_ensemble(spark.createDataFrame(rows, NODE_COLUMNS))


def test_frozen_hand_case(spark):
    model = _ensemble(spark, FROZEN)
    assert model.base_value() == pytest.approx(-2.25)
    row = spark.createDataFrame([(1, 0.1, 0.1, 100000.0)],
                                "sk_id_curr long, ext_source_2 double, ext_source_3 double, amt_goods_price double")
    scored = trees.score(row, model, keep=["sk_id_curr"], cutoff=0.42, inclusive=True).first()
    assert scored["margin"] == pytest.approx(-0.3)
    assert scored["probability"] == pytest.approx(0.425557, abs=1e-6)
    assert scored["prediction"] == 1
    assert trees.score(row, model).first()["prediction"] == 0
    shap = dict(zip(model.features, trees.explain(row, model, ["sk_id_curr"]).first()["shap"]))
    assert shap["ext_source_2"] == pytest.approx(1.4625)
    assert shap["ext_source_3"] == pytest.approx(0.7875)
    assert shap["amt_goods_price"] == pytest.approx(-0.3)


def _random_tree(rng, features, depth, node_id, rows, cover):
    if depth == 0 or rng.random() < 0.2:
        rows.append((node_id, None, None, None, None, None, cover, round(rng.uniform(-1, 1), 3)))
        return node_id + 1
    f = rng.choice(features)
    left_cover = round(cover * rng.uniform(0.1, 0.9), 3)
    me = node_id
    rows.append(None)
    next_id = node_id + 1
    left = next_id
    next_id = _random_tree(rng, features, depth - 1, next_id, rows, left_cover)
    right = next_id
    next_id = _random_tree(rng, features, depth - 1, next_id, rows, cover - left_cover)
    rows[rows.index(None)] = (me, f, round(rng.uniform(0, 1), 2), left, right, rng.random() < 0.5, cover, None)
    return next_id


def _expectation(nodes, nid, x, subset, features):
    n = nodes[nid]
    if n.is_leaf:
        return n.leaf_value
    i = features.index(n.feature)
    if i in subset:
        left = n.default_left if np.isnan(x[i]) else x[i] <= n.threshold
        return _expectation(nodes, n.left if left else n.right, x, subset, features)
    return (nodes[n.left].cover * _expectation(nodes, n.left, x, subset, features)
            + nodes[n.right].cover * _expectation(nodes, n.right, x, subset, features)) / n.cover


def test_matches_brute_force_shapley(spark):
    rng = random.Random(11)
    features = ["a", "b", "c", "d"]
    rows = []
    for t in range(4):
        tree_rows = []
        _random_tree(rng, features[:3] if t % 2 else features, 4, 0, tree_rows, 100.0)
        rows += [(t, *r) for r in tree_rows]
    model = trees.TreeEnsemble.from_rows([dict(zip(
        ["tree_id", "node_id", "feature", "threshold", "left_child", "right_child", "default_left",
         "cover", "leaf_value"], r)) for r in rows])
    compiled = treeshap.add_pattern_tables(treeshap.compile_paths(trees._paths(model), model.features))
    deep = treeshap.compile_paths(trees._paths(model), model.features)
    x = np.array([[rng.random() if rng.random() > 0.2 else np.nan for _ in model.features] for _ in range(25)])
    fast = treeshap.shap_values(x, compiled)
    slow = treeshap.shap_values(x, deep)
    m = len(model.features)
    for r in range(len(x)):
        brute = np.zeros(m)
        for nodes in model.trees.values():
            for i in range(m):
                others = [k for k in range(m) if k != i]
                for size in range(m):
                    for s in itertools.combinations(others, size):
                        w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                        brute[i] += w * (_expectation(nodes, 0, x[r], set(s) | {i}, model.features)
                                         - _expectation(nodes, 0, x[r], set(s), model.features))
        assert np.allclose(fast[r], brute, atol=1e-12)
        assert np.allclose(slow[r], brute, atol=1e-12)


def test_additivity_on_frozen_model(spark, sf001):
    model = sc.frozen_model(spark, sf001)
    apps = spark.read.parquet(f"{sf001}/application_test.parquet").dropDuplicates(["sk_id_curr"])
    explained = trees.explain(apps, model, ["sk_id_curr"])
    scored = trees.score(apps, model, keep=["sk_id_curr"])
    joined = explained.join(scored, "sk_id_curr").select(
        (F.aggregate("shap", F.lit(0.0), lambda a, b: a + b) + F.lit(model.base_value())
         - F.col("margin")).alias("err"))
    assert joined.agg(F.max(F.abs("err"))).first()[0] < 1e-9


def test_broken_node_table_is_repaired(spark):
    broken = [
        (0, 0, "a", 0.5, 1, None, True, 10.0, None),
        (0, 1, "b", None, 2, 3, None, 6.0, None),
        (0, 2, None, None, None, None, None, 2.0, 1.0),
        (0, 3, None, None, None, None, None, 4.0, None),
        (1, 0, "a", 0.2, 7, 8, True, 5.0, None),
    ]
    model = _ensemble(spark, broken)
    rows = spark.createDataFrame([(1, 0.1, 0.9), (2, 0.9, None)], "k long, a double, b double")
    margins = [r["margin"] for r in trees.score(rows, model, keep=["k"]).orderBy("k").collect()]
    assert margins == [1.0, 1.0]
    explained = trees.explain(rows, model, ["k"]).collect()
    assert all(abs(sum(r["shap"]) + model.base_value() - 1.0) < 1e-12 for r in explained)


def test_scoring_matches_sql(spark, sf001):
    assert_same(sc.score_feature_table(spark, sf001), sf001, sc.SCORE_FEATURE_TABLE_SQL)
    assert_same(sc.prediction_summary(spark, sf001), sf001, sc.PREDICTION_SUMMARY_SQL)


def test_batch_inference_scores_every_row(spark, odd):
    out = sc.batch_inference(spark, odd, output=None)
    assert out.count() == spark.read.parquet(f"{odd}/application_test.parquet").count()


def test_risk_report_top_features(spark, sf001):
    report = sc.applicant_risk_report(spark, sf001).collect()
    shap = {(r["sk_id_curr"], r["feature"]): r["shap"] for r in sc.tree_shap(spark, sf001).collect()}
    for r in report[:50]:
        mine = sorted([(f, s) for (k, f), s in shap.items() if k == r["sk_id_curr"] and s != 0],
                      key=lambda p: (-abs(p[1]), p[0]))[:3]
        assert r["top_features"] == [f for f, _ in mine]
        assert r["verdict"] == ("HIGH RISK" if r["probability"] >= 0.42 else "LOW RISK")


def test_shap_importance_ranks(spark, sf001):
    rows = sc.shap_importance(spark, sf001).collect()
    assert len(rows) == 7
    for r in rows:
        assert r["rank"] == 1 + sum(1 for o in rows if o["mean_abs_shap"] > r["mean_abs_shap"])


def test_missing_model_fails_before_work(spark, tmp_path):
    with pytest.raises(Exception):
        sc.batch_inference(spark, str(tmp_path))


def _grown(rng, depth, features):
    rows = []
    _random_tree(rng, features, depth, 0, rows, 1000.0)
    names = ["tree_id", "node_id", "feature", "threshold", "left_child", "right_child", "default_left", "cover",
             "leaf_value"]
    return trees.TreeEnsemble.from_rows([dict(zip(names, (0, *r))) for r in rows])


def test_deep_trees_match_the_tables_of_patterns():
    model = _grown(random.Random(5), 9, list("abcdef"))
    paths = trees._paths(model)
    tabled = treeshap.add_pattern_tables(treeshap.compile_paths(paths, model.features))
    walked = treeshap.compile_paths(paths, model.features)
    assert "table" in tabled[0] and "table" not in walked[0]
    x = np.random.default_rng(5).random((300, 6))
    x[::7, 2] = np.nan
    assert np.allclose(treeshap.shap_values(x, tabled), treeshap.shap_values(x, walked), atol=1e-11)


def test_explaining_many_rows_of_a_large_tree_takes_bounded_memory():
    features = [f"f{i}" for i in range(9)]
    leaves = []
    for leaf in range(512):
        path = [(features[level], 0.5, not leaf >> (8 - level) & 1, True, 0.5) for level in range(9)]
        leaves.append((float(leaf), path))
    compiled = treeshap.add_pattern_tables(treeshap.compile_paths([leaves], features))
    assert "table" not in compiled[0]
    x = np.random.default_rng(1).random((10_000, 9))
    tracemalloc.start()
    shap = treeshap.shap_values(x, compiled)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 << 20
    # Each split moves the value by its bit of the leaf's number, whatever the others do.
    assert np.allclose(shap, np.where(x > 0.5, 0.5, -0.5) * 2.0 ** np.arange(8, -1, -1))


def test_shallow_trees_are_looked_up_by_the_ways_at_their_splits():
    leaves = [(1.0, [("a", 0.5, True, True, 0.4), ("b", 0.0, True, False, 0.3)]),
              (-2.0, [("a", 0.5, True, True, 0.4), ("b", 0.0, False, False, 0.7)]),
              (3.0, [("a", 0.5, False, True, 0.6)])]
    walked = treeshap.compile_paths([leaves], ["a", "b", "unused"])
    tabled = treeshap.add_pattern_tables(treeshap.compile_paths([leaves], ["a", "b", "unused"]))
    assert tabled[0]["outcomes"].shape == (4, 3)
    x = np.array([[p, q, 0.0] for p in (0.5, 0.6, np.nan) for q in (0.0, 0.1, np.nan)])
    assert np.allclose(treeshap.shap_values(x, tabled), treeshap.shap_values(x, walked), atol=1e-12)


def test_many_rows_of_a_large_tree_are_explained_by_its_parts(monkeypatch):
    model = _grown(random.Random(7), 9, list("abcdefg"))
    compiled = treeshap.compile_paths(trees._paths(model), model.features)
    x = np.random.default_rng(7).random((5_000, 7))
    x[::9, 3] = np.nan
    walked = np.concatenate([treeshap.shap_values(x[i:i + 500], compiled) for i in range(0, len(x), 500)])
    # A walk for every row takes many times the rows' number of steps; the parts are walked once.
    walks, real = [], treeshap._walked
    monkeypatch.setattr(treeshap, "_walked", lambda *a: walks.append(a[3][0]) or real(*a))
    assert np.allclose(treeshap.shap_values(x, compiled), walked, atol=1e-12)
    assert walks and max(walks) <= 1 << treeshap.PART_CHOICES


def test_leaves_with_too_many_features_are_walked():
    features = [f"f{i}" for i in range(12)]
    leaves = [(float(i), [(f, 0.5, True, True, 0.5) for f in features[:i]] + [(f, 0.5, False, True, 0.5) for f in features[i:i + 1]])
              for i in range(12, -1, -1)]
    compiled = treeshap.compile_paths([leaves], features)
    assert not compiled[0]["parts"]
    x = np.random.default_rng(2).random((2_000, 12))
    reached = np.where((x > 0.5).any(axis=1), (x > 0.5).argmax(axis=1), 12)
    base = sum(value * 0.5 ** len(path) for value, path in leaves)
    assert np.allclose(treeshap.shap_values(x, compiled).sum(axis=1) + base, reached)


def test_batches_are_gathered_without_losing_rows():
    found = list(treeshap.gathered(iter([[1] * 3, [], [2] * 4, [3]]), 5))
    assert found == [[[1] * 3, [], [2] * 4], [[3]]] and not list(treeshap.gathered(iter([[]])))
