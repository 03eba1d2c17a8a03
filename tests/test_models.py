import os

import pytest
from pyspark.sql import functions as F

from creditlens.operators import trees
from creditlens.plans import training_jobs as tr
from creditlens.plans.search_journal import checksum


def test_search_settings_are_distinct_and_seeded():
    a = tr.sample_settings(20, 42)
    b = tr.sample_settings(20, 42)
    assert a == b and len({tuple(sorted(s.items())) for s in a}) == 20
    for s in a:
        for k, v in s.items():
            assert v in tr.SEARCH_SPACE[k]


def test_trial_summary_laws(spark):
    rows = [(t, {"n_estimators": "50"}, f, 0.5 + 0.01 * t + 0.001 * f, 0.9, 1.0 + f, 0.1)
            for t in range(4) for f in range(5)]
    rows += [(4, {"n_estimators": "70"}, f, 0.53 + 0.001 * f, 0.9, 1.0, 0.1) for f in range(5)]
    search = spark.createDataFrame(rows, tr.SEARCH_SCHEMA)
    table = {r["trial"]: r for r in tr.summarize_trials(search).collect()}
    means = {t: r["mean_test_score"] for t, r in table.items()}
    for t, r in table.items():
        folds = [r[f"split{f}_test_score"] for f in range(5)]
        assert r["mean_test_score"] == pytest.approx(sum(folds) / 5)
        assert r["rank_test_score"] == 1 + sum(1 for m in means.values() if m > means[t] + 1e-15)
    assert table[3]["rank_test_score"] == table[4]["rank_test_score"] == 1


@pytest.mark.skipif(os.environ.get("CREDITLENS_QUICK") == "1", reason="long fit")
def test_shipped_model_quality(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    out = tr.train_boosted_leaves(spark, data_dir).select(F.col("target").alias("actual"), "probability")
    pos = out.where("actual = 1").count()
    assert out.count() >= 1000 and pos > 0
    from creditlens.operators import metrics as M
    scored = out.withColumn("g", F.lit(0))
    auc = M.roc_auc(M.cumulative(M.score_counts(scored, ["g"]), ["g"]), ["g"]).first()["auc"]
    assert auc >= 0.70


def test_cross_validation_covers_every_fold(spark, sf0001):
    rows = tr.cross_validate(spark, sf0001, settings={"n_estimators": 2, "max_depth": 2}).collect()
    train = tr.prepared(spark, sf0001).where("split = 'train'").count()
    assert len(rows) == 10
    assert sum(r["rows"] for r in rows if r["side"] == "test") == train
    assert all(0 <= r["auc"] <= 1 for r in rows)


def test_forest_explanations_add_up_to_the_probability(spark, sf0001, tmp_path):
    rows = tr.explain_random_forest(spark, sf0001, n_trees=8, max_depth=5, output=str(tmp_path / "forest")).collect()
    held_out = tr.prepared(spark, sf0001).where("split = 'test'").count()
    assert len(rows) == 7 * held_out and len({r["base_value"] for r in rows}) == 1
    shap, probability = {}, {}
    for r in rows:
        shap[r["sk_id_curr"]] = shap.get(r["sk_id_curr"], r["base_value"]) + r["shap"]
        probability[r["sk_id_curr"]] = r["probability"]
    assert all(abs(shap[k] - probability[k]) < 1e-6 for k in shap)
    assert spark.read.parquet(str(tmp_path / "forest" / "shap_importance")).count() == 7


def test_checksums_follow_the_rows(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, None, "b")], "k long, x string, y string")
    other = spark.createDataFrame([(1, "a", None), (2, "b", None)], "k long, x string, y string")
    assert checksum(rows) == checksum(rows.orderBy(F.desc("k"))) != checksum(other)
    assert checksum(rows) != checksum(rows.union(rows.limit(1)))


def test_training_report_and_importance_of_a_forest(spark, sf0001, tmp_path):
    report = tr.train_default_model(spark, sf0001, output=str(tmp_path / "model"), algorithm="random_forest",
                                    settings={"n_estimators": 4, "max_depth": 3}).collect()
    data = tr.prepared(spark, sf0001)
    assert {r["data_split"]: r["rows"] for r in report} == {
        r["split"]: r["count"] for r in data.groupBy("split").count().collect()}
    assert spark.read.parquet(str(tmp_path / "model" / "shap_importance")).count() == 7


def test_feature_sets_share_one_split(spark, sf0001):
    rows = {r["feature_set"]: r for r in tr.compare_feature_sets(spark, sf0001, {"n_estimators": 2, "max_depth": 2}).collect()}
    assert {name: r["features"] for name, r in rows.items()} == {"shipped": 7, "history": 15, "all": 35}
    split = {r["split"]: r["count"] for r in tr.prepared(spark, sf0001).groupBy("split").count().collect()}
    for r in rows.values():
        assert (r["train_rows"], r["test_rows"]) == (split["train"], split["test"])
        assert 0 <= r["train_auc"] <= 1 and 0 <= r["test_auc"] <= 1 and 0 <= r["test_f1"] <= 1
