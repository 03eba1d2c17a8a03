import math
import os
import random
from statistics import mean, variance

import pytest
from pyspark.sql import functions as F
from creditlens.plans import model_review_jobs as mr
from tests.compare import assert_same

SCORES = "model_version string, sk_id_curr long, probability double, actual int"


def _placements(scores, labels):
    """Share of the other class on the right side of each applicant, ties half."""
    def right(a, b):
        return 1.0 if a > b else 0.5 if a == b else 0.0
    return [mean(right(s, t) if y else right(t, s) for t, z in zip(scores, labels) if z != y)
            for s, y in zip(scores, labels)]


def test_comparison_matches_counting_pairs(spark):
    rng = random.Random(5)
    labels = [int(rng.random() < 0.3) for _ in range(120)]
    scores = {"good": [round(0.4 * y + rng.random(), 1) for y in labels], "poor": [round(rng.random(), 1) for _ in labels]}
    rows = [(v, i, s, y) for v in scores for i, (s, y) in enumerate(zip(scores[v], labels))]
    rows += [("apart", 1000, 0.5, 1), ("good", 2000, 0.5, 1), ("poor", 2000, 0.5, 0)]  # no pair, and unequal outcomes
    [got] = mr.compare_models(spark.createDataFrame(rows, SCORES)).collect()
    good, poor = (_placements(scores[v], labels) for v in ("good", "poor"))
    gaps = {c: [a - b for a, b, y in zip(good, poor, labels) if y == c] for c in (0, 1)}
    error = math.sqrt(sum(variance(g) / len(g) for g in gaps.values()))
    assert (got["model_a"], got["model_b"], got["applicants"], got["defaults"]) == ("good", "poor", 120, sum(labels))
    assert got["auc_a"] == pytest.approx(mean(p for p, y in zip(good, labels) if y))
    assert got["standard_error"] == pytest.approx(error, abs=1e-9)
    assert got["better"] == "good"


def test_equal_models_do_not_differ(spark):
    rows = [(v, i, i / 10, i % 2) for v in ("a", "b") for i in range(10)]
    [got] = mr.compare_models(spark.createDataFrame(rows, SCORES)).collect()
    assert got["auc_a"] == got["auc_b"] and got["standard_error"] == 0.0 and got["better"] is None


def test_comparison_matches_sql(spark, sf001, odd):
    assert_same(mr.compare_logged_models(spark, sf001), sf001, mr.COMPARE_LOGGED_MODELS_SQL)
    assert_same(mr.compare_logged_models(spark, odd), odd, mr.COMPARE_LOGGED_MODELS_SQL)


def _rising(points):
    """The rising curve of least squared error at each distinct score: the largest, over
    starts up to it, of the smallest mean over ends from it on."""
    xs = sorted({x for x, _ in points})
    def level(lo, hi):
        return mean(y for x, y in points if lo <= x <= hi)
    return {x: max(min(level(a, b) for b in xs if b >= x) for a in xs if a <= x) for x in xs}


def test_curves_have_the_least_squared_error(spark):
    rng = random.Random(6)
    points = [(round(rng.random(), 2), 0) for _ in range(60)]
    points = [(x, int(rng.random() < x)) for x, _ in points]
    scores = spark.createDataFrame([("v", i, x, y) for i, (x, y) in enumerate(points)], SCORES)
    curves = mr.fit_curves(scores)
    want = _rising(points)
    got = mr.calibrate(scores, curves).collect()
    assert [r["calibrated_probability"] for r in got] == pytest.approx([want[r["probability"]] for r in got])
    assert mean(r["calibrated_probability"] for r in got) == pytest.approx(mean(y for _, y in points))
    low, high = sorted(want)[:2]
    others = spark.createDataFrame([("v", 1, -1.0, 0), ("v", 2, 2.0, 0), ("v", 3, (low + high) / 2, 0), ("w", 4, 0.5, 0)], SCORES)
    at = {r["sk_id_curr"]: r["calibrated_probability"] for r in mr.calibrate(others, curves).collect()}
    assert at == {1: pytest.approx(want[low]), 2: pytest.approx(max(want.values())),
                  3: pytest.approx((want[low] + want[high]) / 2), 4: None}


def test_no_scores_no_curves(spark):
    empty = spark.createDataFrame([], SCORES)
    assert mr.calibrate(empty, mr.fit_curves(empty)).count() == 0


def test_calibrated_scores_keep_their_order(spark, odd):
    log = spark.read.parquet(f"{odd}/prediction_log.parquet").where(
        "data_split = 'test' AND probability IS NOT NULL AND NOT isnan(probability)")
    rows = mr.calibrate_scores(spark, odd).orderBy("model_version", "probability").collect()
    assert len(rows) == log.select("model_version", "sk_id_curr").distinct().count()
    for a, b in zip(rows, rows[1:]):
        assert a["model_version"] != b["model_version"] or a["calibrated_probability"] <= b["calibrated_probability"]


def test_groups_are_compared_by_their_rates(spark):
    rows = [("F", 0, 0.5), ("F", 0, 0.1), ("F", 1, 0.42), ("F", 1, 0.2), ("f ", 0, 0.9), (None, 1, 0.0)]
    df = spark.createDataFrame(rows, "sex string, target int, probability double")
    got = {r["level"]: tuple(r)[2:] for r in mr.compare_groups(df, {"sex": F.col("sex")}).collect()}
    assert got["F"] == pytest.approx((4, 0.5, 0.305, 0.5, 0.5, 0.5, 0.5))
    assert got["f "] == (1, 0.0, 0.9, 1.0, 1.0, None, 0.0)
    assert got[None] == (1, 1.0, 0.0, 0.0, None, 1.0, 1.0)


def test_every_applicant_counts_once_per_attribute(spark, odd):
    rows = mr.decision_fairness(spark, odd).collect()
    n = spark.read.parquet(f"{odd}/application_train.parquet").count()
    for attribute in ("code_gender", "name_family_status", "age"):
        assert sum(r["applicants"] for r in rows if r["attribute"] == attribute) == n
