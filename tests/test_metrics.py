import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditlens.functions.prefix import running_totals
from creditlens.operators import metrics as M
from creditlens.plans import evaluation_jobs as ev
from tests.compare import assert_same

SCORES = [(0, 0.1), (0, 0.4), (0, 0.4), (1, 0.4), (1, 0.42), (1, 0.8)]
TIES = [(1, 0.9), (0, 0.7), (0, 0.5), (1, 0.3)]


def _cum(spark, rows):
    df = spark.createDataFrame([("g", y, s) for y, s in rows], "g string, actual int, probability double")
    return df, M.cumulative(M.score_counts(df, ["g"]), ["g"], buckets=3)


def test_hand_worked_metrics(spark):
    _, cum = _cum(spark, SCORES)
    sweep = {r["threshold"]: r for r in M.threshold_table(cum, ["g"]).collect()}
    assert (sweep[0.8]["tp"], sweep[0.8]["fp"], sweep[0.8]["f1"]) == (1, 0, pytest.approx(0.5))
    assert (sweep[0.42]["tp"], sweep[0.42]["fp"], sweep[0.42]["f1"]) == (2, 0, pytest.approx(0.8))
    assert (sweep[0.4]["tp"], sweep[0.4]["fp"], sweep[0.4]["f1"]) == (3, 2, pytest.approx(0.75))
    assert (sweep[0.1]["tp"], sweep[0.1]["fp"], sweep[0.1]["f1"]) == (3, 3, pytest.approx(2 / 3))
    assert M.roc_auc(cum, ["g"]).first()["auc"] == pytest.approx(0.888889, abs=1e-6)
    assert M.average_precision(cum, ["g"]).first()["ap"] == pytest.approx(0.866667, abs=1e-6)
    assert M.best_threshold(cum, ["g"]).first()["threshold"] == 0.42


def test_best_threshold_tie_takes_lowest(spark):
    _, cum = _cum(spark, TIES)
    best = M.best_threshold(cum, ["g"]).first()
    assert best["threshold"] == 0.3 and best["f1"] == pytest.approx(2 / 3)


def test_best_threshold_compares_exact_fractions(spark):
    # 2a / (2a + 1) is below (2a + 2) / (2a + 3), but both are the same double.
    a = 10 ** 9
    close = spark.createDataFrame([("g", 0.2, a, 1, a), ("g", 0.4, a + 1, 1, a + 1)],
                                  "g string, score double, tp long, fp long, P long")
    assert 2 * a / (2 * a + 1) == 2 * (a + 1) / (2 * a + 3)
    assert M.best_threshold(close, ["g"]).first()["threshold"] == 0.4


def test_auc_brute_force_and_curves(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(300)]
    df, cum = _cum(spark, rows)
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert M.roc_auc(cum, ["g"]).first()["auc"] == pytest.approx(wins / (len(pos) * len(neg)))
    roc = M.roc_curve(cum, ["g"]).collect()
    assert len(roc) == len({s for _, s in rows}) + 1
    assert any(r["threshold"] is None and r["fpr"] == 0 and r["tpr"] == 0 for r in roc)
    approx = M.approx_roc_auc(df, ["g"]).first()["auc"]
    assert approx == pytest.approx(wins / (len(pos) * len(neg)), rel=0.01)


def test_bucketed_running_totals_equal_plain_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), rng.random(), rng.randint(0, 5)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, s double, v long").dropDuplicates(["g", "s"])
    got = running_totals(df, ["g"], "s", ["v"], buckets=17).select("g", "s", "cum_v", "total_v")
    plain = df.select("g", "s", F.sum("v").over(
        Window.partitionBy("g").orderBy(F.col("s").desc())).alias("cum_v"),
        F.sum("v").over(Window.partitionBy("g")).alias("total_v"))
    assert sorted(got.collect()) == sorted(plain.collect())


def test_repeated_log_rows_count_once(spark, odd):
    log = spark.read.parquet(f"{odd}/prediction_log.parquet")
    distinct = log.where(F.col("probability").isNotNull()).dropDuplicates(["model_version", "sk_id_curr"])
    total = ev.classification_metrics(spark, odd).agg(F.sum("n")).first()[0]
    assert total == distinct.count()


@pytest.mark.parametrize("job,sql", [
    ("classification_metrics", ev.CLASSIFICATION_METRICS_SQL), ("roc_auc", ev.ROC_AUC_SQL),
    ("roc_curve", ev.ROC_CURVE_SQL), ("pr_curve", ev.PR_CURVE_SQL),
    ("average_precision", ev.AVERAGE_PRECISION_SQL), ("threshold_sweep", ev.THRESHOLD_SWEEP_SQL),
    ("best_threshold", ev.BEST_THRESHOLD_SQL), ("train_test_report", ev.TRAIN_TEST_REPORT_SQL),
    ("cv_fold_metrics", ev.CV_FOLD_METRICS_SQL), ("cv_summary", ev.CV_SUMMARY_SQL),
    ("trial_summary", ev.TRIAL_SUMMARY_SQL), ("top_trials", ev.TOP_TRIALS_SQL),
])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(getattr(ev, job)(spark, sf001), sf001, sql)


def test_approx_sweep_counts_are_exact(spark, sf001):
    approx = ev.approx_threshold_sweep(spark, sf001)
    exact = ev.threshold_sweep(spark, sf001).select(
        "model_version", "data_split", "threshold", F.col("tp").alias("etp"), F.col("fp").alias("efp"))
    joined = approx.join(exact, ["model_version", "data_split", "threshold"], "left")
    assert joined.where((F.col("tp") != F.col("etp")) | (F.col("fp") != F.col("efp"))
                        | F.col("etp").isNull()).count() == 0
    assert approx.groupBy("model_version", "data_split").count().where("count != 99").count() == 0


def test_versions_without_any_score_are_no_trials(spark, tmp_path):
    rows = [("a", 1, "train", 0, 0.2, 0), ("a", 2, "train", 0, 0.7, 1), ("b", 1, "test", None, 0.3, 0), ("c", 1, "train", 0, None, 0)]
    (spark.createDataFrame(rows, "model_version string, sk_id_curr long, data_split string, cv_fold int, "
                                 "probability double, actual int").write.parquet(str(tmp_path / "prediction_log.parquet")))
    assert [r["model_version"] for r in ev.top_trials(spark, str(tmp_path)).orderBy("position").collect()] == ["a", "b"]
