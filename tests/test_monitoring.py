import math
import random
from collections import defaultdict

import pytest

from creditlens.plans import monitoring_jobs as mj
from tests.compare import assert_same


def _tenths(values, reference=None):
    """Rank groups by counting, None for nulls."""
    known = [v for v in (reference or values) if v is not None]
    return [None if v is None else min(9, 10 * sum(k < v for k in known) // len(known)) for v in values]


def _index(a, b):
    """Sum of (p - q) ln(p / q) over the groups of two lists."""
    total = 0.0
    for g in set(a) | set(b):
        p, q = (a.count(g) + 0.5) / len(a), (b.count(g) + 0.5) / len(b)
        total += (p - q) * math.log(p / q)
    return total


def test_calibration_matches_sql(spark, sf001, odd):
    assert_same(mj.score_calibration(spark, sf001), sf001, mj.SCORE_CALIBRATION_SQL)
    assert_same(mj.score_calibration(spark, odd), odd, mj.SCORE_CALIBRATION_SQL)


def test_screening_matches_counting(spark):
    rng = random.Random(2)
    rows = [(i, rng.randint(0, 1), rng.choice([None, round(rng.random(), 2)]), rng.choice(["a", "A", "a ", None]),
             rng.choice([0.0, 1.0, 2.0]), None) for i in range(400)]
    df = spark.createDataFrame(rows, "sk_id_curr long, target int, x double, t string, dpd_ind double, e double")
    got = {r["feature"]: r for r in mj.screen_features(df).collect()}
    assert set(got) == {"x", "t", "dpd_ind", "e"}
    groups = {"x": _tenths([r[2] for r in rows]), "t": [r[3] for r in rows], "dpd_ind": [r[4] for r in rows],
              "e": [None] * len(rows)}
    for name, of in groups.items():
        by_label = defaultdict(list)
        for g, r in zip(of, rows):
            by_label[r[1]].append(g)
        assert got[name]["groups"] == len(set(of))
        assert got[name]["null_share"] == pytest.approx(of.count(None) / len(of))
        assert got[name]["information_value"] == pytest.approx(_index(by_label[0], by_label[1]))
    one_label = mj.screen_features(df.where("target = 0")).collect()
    assert all(r["information_value"] is None for r in one_label)


def test_feature_screening_covers_the_feature_table(spark, odd):
    assert mj.feature_screening(spark, odd).count() == 26


def test_population_shift_matches_counting(spark):
    rng = random.Random(3)
    old = [(rng.choice([None, round(rng.gauss(0, 1), 1)]), None) for _ in range(300)]
    new = [(rng.choice([None, round(rng.gauss(1, 1), 1)]), 1.0) for _ in range(200)]
    a, b = (spark.createDataFrame(rows, "x double, y double") for rows in (old, new))
    got = {r["feature"]: r for r in mj.compare_populations(a, b).collect()}
    reference = [r[0] for r in old]
    assert got["x"]["stability_index"] == pytest.approx(
        _index(_tenths(reference), _tenths([r[0] for r in new], reference)))
    assert got["x"]["test_null_share"] == pytest.approx([r[0] for r in new].count(None) / 200)
    assert got["y"]["stability_index"] is None and got["y"]["train_null_share"] == 1.0
    same = {r["feature"]: r["stability_index"] for r in mj.compare_populations(a, a).collect()}
    assert same["x"] == 0.0


def test_population_shift_has_each_input_and_the_score(spark, sf001):
    rows = mj.population_shift(spark, sf001).collect()
    assert len(rows) == 8 and all(r["stability_index"] >= 0 for r in rows)
