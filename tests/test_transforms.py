import random

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from creditlens.operators import transforms as tf
from creditlens.plans import transform_jobs as tj
from tests.compare import assert_same


def test_median_and_scale_hand_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    med = tf.exact_medians(df, ["x"])
    assert med == {"x": 2.5}
    mean, sd = tf.scaling(df.where("x IS NOT NULL"), med)["x"]
    assert mean == pytest.approx(4.0) and sd == pytest.approx(3.535534, abs=1e-6)


def test_exact_median_multi_pass(spark):
    rng = random.Random(1)
    values = [round(rng.gauss(0, 1), 3) for _ in range(5001)] + [0.5] * 300
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    got = tf.exact_medians(df, ["x"])["x"]
    assert got == pytest.approx(float(np.median(values)))
    even = spark.createDataFrame([(v,) for v in values[:5000]], "x double")
    assert tf.exact_medians(even, ["x"])["x"] == pytest.approx(float(np.median(values[:5000])))
    allnull = spark.createDataFrame([(None,)], "x double")
    assert tf.exact_medians(allnull, ["x"]) == {"x": None}


def test_one_hot_and_ordinal(spark):
    train = spark.createDataFrame([("b", 10.0), ("a", 2.0), (None, None)], "c string, o double")
    assert tf.category_levels(train, ["c"]) == {"c": ["a", "b", "missing"]}
    assert tf.ordinal_levels(train, ["o"]) == {"o": ["0.0", "2.0", "10.0"]}
    test = spark.createDataFrame([("a", None), ("b", 2.0), ("z", 10.0), (None, 7.0)], "c string, o double")
    model = tf.FeatureAssembler(categoricalCols=["c"], ordinalCols=["o"]).fit(train)
    assert model.slot_names() == ["c=a", "c=b", "c=missing", "o"]
    assert [r["features"] for r in model.transform(test).collect()] == [
        [1.0, 0.0, 0.0, 0.0], [0.0, 1.0, 0.0, 1.0], [0.0, 0.0, 0.0, 2.0], [0.0, 0.0, 1.0, -1.0]]


def test_assembler_saves_in_a_pipeline(spark, tmp_path):
    train = spark.createDataFrame([(1.0, "x", 1.0), (None, "y", 2.0), (3.0, None, None)],
                                  "a double, c string, o double")
    stage = tf.FeatureAssembler(numericCols=["a"], categoricalCols=["c"], ordinalCols=["o"])
    model = Pipeline(stages=[stage]).fit(train)
    path = str(tmp_path / "assembler")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    before = [r["features"] for r in model.transform(train).collect()]
    after = [r["features"] for r in loaded.transform(train).collect()]
    assert before == after and len(before[0]) == 1 + 3 + 1


@pytest.mark.parametrize("job,sql", [
    ("impute_median", tj.IMPUTE_MEDIAN_SQL), ("standardize_numeric", tj.STANDARDIZE_NUMERIC_SQL),
    ("fill_categories", tj.FILL_CATEGORIES_SQL), ("one_hot_encode", tj.ONE_HOT_ENCODE_SQL),
    ("ordinal_encode", tj.ORDINAL_ENCODE_SQL),
])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(getattr(tj, job)(spark, sf001), sf001, sql)


def test_approx_median_rank_error(spark, sf001):
    train = tj.model_inputs(spark.read.parquet(f"{sf001}/application_train.parquet"))
    approx = tf.approx_medians(train, ["amt_credit", "ext_source_1"])
    for c, v in approx.items():
        values = [r[0] for r in train.select(c).collect() if r[0] is not None]
        m = len(values)
        below = sum(1 for x in values if x < v)
        above = sum(1 for x in values if x > v)
        assert below <= m / 2 + 0.001 * m and above <= m / 2 + 0.001 * m


def test_assemble_features_width(spark, sf001):
    out = tj.assemble_features(spark, sf001).collect()
    widths = {len(r["features"]) for r in out}
    assert len(widths) == 1


def test_exact_median_heavy_ties(spark):
    df = spark.createDataFrame([(1.0,)] * 500 + [(2.0,)] * 500 + [(3.0,)], "x double")
    assert tf.exact_medians(df, ["x"])["x"] == 2.0
    even = spark.createDataFrame([(1.0,)] * 500 + [(2.0,)] * 500, "x double")
    assert tf.exact_medians(even, ["x"])["x"] == 1.5


def test_assembler_with_all_null_column(spark):
    train = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    model = tf.FeatureAssembler(numericCols=["a", "b"]).fit(train)
    rows = model.transform(train).collect()
    assert all(r["features"][1] == 0.0 for r in rows)
    assert [r["features"][0] for r in rows] == [-1.0, 1.0]


def test_medians_of_several_columns(spark):
    rng = random.Random(4)
    rows = [(rng.gauss(0, 1), float(rng.randint(0, 3)), None) for _ in range(1000)]
    got = tf.exact_medians(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"])
    assert got["a"] == pytest.approx(float(np.median([r[0] for r in rows])))
    assert got["b"] == float(np.median([r[1] for r in rows])) and got["c"] is None


def test_encoders_join_level_tables(spark):
    train = spark.createDataFrame([("b", 10.0), ("a", 2.0), (None, None)], "c string, o double")
    test = spark.createDataFrame([(1, "a", None), (2, "b", 2.0), (3, "z", 10.0), (4, None, 7.0), (4, None, 7.0)],
                                 "k long, c string, o double")
    hot = sorted(tuple(r) for r in tf.one_hot(test, train, ["c"], ["k"]).collect())
    assert hot == [(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [0.0, 0.0, 0.0]),
                   (4, [0.0, 0.0, 1.0]), (4, [0.0, 0.0, 1.0])]
    codes = sorted(tuple(r) for r in tf.ordinal(test, train, ["o"], ["k"]).collect())
    assert codes == [(1, 0.0), (2, 1.0), (3, 2.0), (4, -1.0), (4, -1.0)]
    empty = tf.one_hot(test, train.limit(0), ["c"], ["k"]).collect()
    assert len(empty) == 5 and all(r["encoded"] == [] for r in empty)


def test_text_flags_raise(spark):
    df = spark.createDataFrame([("1",), (None,), ("UNK",)], "f string")
    assert [r[0] for r in df.select(tf.flag_value("f")).collect()] == [1.0, -1.0, -1.0]
    with pytest.raises(Exception, match="holds text"):
        spark.createDataFrame([("Y",)], "f string").select(tf.flag_value("f")).collect()


def test_assembled_vectors_hold_the_single_encodings(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["a", "b", None, "c d"]), rng.choice([0.0, -0.0, 1e-9, 3.5e12, None]), rng.choice([1.0, 4.0, None]))
            for i in range(60)]
    table = spark.createDataFrame(rows, "k long, c string, o double, x double")
    train = table.where("k < 20 AND (c IS NULL OR c <> 'b') AND (o IS NULL OR o < 1)")
    model = tf.FeatureAssembler(numericCols=["x"], categoricalCols=["c"], ordinalCols=["o"]).fit(train)
    hot = {r["k"]: r["encoded"] for r in tf.one_hot(table, train, ["c"], ["k"]).collect()}
    code = {r["k"]: r["o_code"] for r in tf.ordinal(table, train, ["o"], ["k"]).collect()}
    for r in model.transform(table).collect():
        assert r["features"][1:] == [*hot[r["k"]], code[r["k"]]]
        assert r["vector"].toArray().tolist() == r["features"]


def test_many_levels_give_short_plans_and_sparse_vectors(spark):
    def assembled(levels):
        table = spark.range(levels).select(F.concat(F.lit("level "), "id").alias("c"), F.lit(1.5).alias("x"))
        return tf.FeatureAssembler(numericCols=["x"], categoricalCols=["c"]).fit(table).transform(table).select("vector")

    few, many = assembled(3), assembled(20_000)
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (few, many)]
    assert len(plans[1]) < len(plans[0]) + 200
    vector = many.where("true").first()["vector"]
    assert vector.size == 20_001 and len(vector.indices) == 1
