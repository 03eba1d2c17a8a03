import math

import pytest
from pyspark.sql import functions as F

from creditlens.operators import features as feat
from creditlens.plans import feature_jobs
from tests.compare import assert_same

CARD_SCHEMA = ("sk_id_prev long, sk_id_curr long, months_balance int, amt_balance double, "
               "amt_credit_limit_actual double, cnt_instalment_mature_cum double, sk_dpd long, "
               "amt_payment_total_current double, amt_inst_min_regularity double, "
               "amt_receivable_principal double")

# Hand-worked card months: key, month, balance, limit, instalments, dpd, paid, minimum, principal.
CARD_ROWS = [
    (1, -1, 100.0, 1000.0, 3.0, 0, 10.0, 10.0, 80.0),
    (1, -6, 300.0, 500.0, 2.0, 5, 400.0, 15.0, 150.0),
    (1, -7, 0.0, 0.0, 1.0, 0, 0.0, 0.0, 0.0),
    (2, -9, 0.0, 0.0, None, 30, 0.0, None, 0.0),
    (3, -1, None, 200.0, 0.0, None, 5.0, 5.0, 7.0),
    (4, -1, 1200.0, 1000.0, 4.0, 2, 600.0, 60.0, 1200.0),
    (4, -1, -50.0, 1000.0, 1.0, 0, 0.0, 0.0, -50.0),
    (None, -1, 5.0, 10.0, 1.0, 9, 1.0, 1.0, 1.0),
    (4, -2, float("nan"), 100.0, float("nan"), 0, 0.0, 0.0, 1.0),
]


@pytest.fixture
def cards(spark):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(CARD_ROWS)], CARD_SCHEMA)


def test_history_rollup_hand_cases(cards):
    got = {r["sk_id_curr"]: r.asDict() for r in feat.card_history_rollup(cards).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[1]["utilization"] == pytest.approx(400 / 1500)
    assert got[1]["max_utilization"] == pytest.approx(0.6)
    assert (got[1]["mob"], got[1]["max_install"]) == (7, 3.0)
    assert (got[1]["max_dpd_ind"], got[1]["max_dpd_l6m_ind"], got[1]["max_dpd_l1m_ind"]) == (1, 1, 0)
    assert (got[1]["min_pay_ind"], got[1]["min_pay_2p5_ind"]) == (1, 1)
    assert got[1]["amt_prin_bal_pay_avg"] == pytest.approx(0.65)
    assert got[2]["utilization"] is None and got[2]["max_utilization"] is None
    assert (got[2]["mob"], got[2]["max_install"], got[2]["max_dpd_l6m_ind"]) == (9, None, 0)
    assert got[2]["amt_prin_bal_pay_avg"] == 1.0
    assert got[3]["utilization"] == 0.0 and got[3]["max_utilization"] is None
    assert (got[3]["max_dpd_ind"], got[3]["min_pay_ind"], got[3]["min_pay_2p5_ind"]) == (0, 1, 0)
    # The NaN balance month of applicant 4 counts as missing.
    assert got[4]["utilization"] == pytest.approx(1150 / 2100)
    assert got[4]["max_utilization"] == pytest.approx(1.2)
    assert (got[4]["max_dpd_l1m_ind"], got[4]["min_pay_ind"], got[4]["min_pay_2p5_ind"]) == (1, 0, 1)
    assert got[4]["amt_prin_bal_pay_avg"] == 1.0


def test_feature_table_keeps_every_application(spark, cards):
    apps = spark.createDataFrame(
        [(1, 0), (5, 1), (5, 1)], "sk_id_curr long, target int").select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in [
            ("amt_annuity", "double"), ("amt_income_total", "double"), ("amt_credit", "double"),
            ("ext_source_1", "double"), ("ext_source_2", "double"), ("ext_source_3", "double"),
            ("occupation_type", "string"), ("days_employed", "long"), ("cnt_fam_members", "double"),
            ("obs_30_cnt_social_circle", "double"), ("def_30_cnt_social_circle", "double"),
            ("obs_60_cnt_social_circle", "double"), ("def_60_cnt_social_circle", "double"),
            ("amt_req_credit_bureau_year", "double"), ("amt_goods_price", "double")]])
    table = feat.feature_table(apps, cards).collect()
    assert len(table) == 3
    no_history = [r for r in table if r["sk_id_curr"] == 5]
    assert all(r[c] is None for r in no_history for c in feat.HISTORY_COLUMNS)
    assert no_history[0]["occupation_type"] == "Unknown"


def test_bucket_edges(spark):
    rows = [(0.0,), (1.0,), (3.5,), (4.0,), (-1.0,), (None,), (float("inf"),), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double")
    got = [r[0] for r in df.select(feat.bucket("x", feat.FAMILY_EDGES, feat.FAMILY_LABELS)).collect()]
    assert got == ["0", "1", "3", "4 or more", "Unknown", "Unknown", "Unknown", "Unknown"]
    days = spark.createDataFrame([(-1824,), (-1825,), (-3650,), (365243,), (None,)], "days_employed long")
    cols = feat.row_feature_columns()
    got = [r[0] for r in days.select(cols["employment_bkt"]).collect()]
    assert got == ["0-5 years", "5-10 years", "10+ years", "10+ years", "Unknown"]
    counts = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (math.inf,), (None,)], "x double")
    got = [r[0] for r in counts.select(feat.bucket("x", feat.COUNT_EDGES, feat.COUNT_LABELS)).collect()]
    assert got == ["0", "0", "1 or more", "Unknown", "Unknown"]
    price = spark.createDataFrame([(1.0,), (0.0,), (-1.0,), (None,)], "amt_goods_price double")
    got = [r[0] for r in price.select(feat.log_positive("amt_goods_price")).collect()]
    assert got == [0.0, None, None, None]


def test_rollup_is_one_aggregate_and_one_join(spark, sf001):
    plan = feature_jobs.feature_table(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") <= 2  # partial + final of the single rollup
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("job,sql", [
    ("application_row_features", feat.APPLICATION_ROW_FEATURES_SQL),
    ("card_history_rollup", feat.CARD_HISTORY_ROLLUP_SQL),
    ("feature_table", feat.FEATURE_TABLE_SQL),
    ("inference_features", feat.INFERENCE_FEATURES_SQL),
    ("default_rate_by_segment", feat.DEFAULT_RATE_BY_SEGMENT_SQL),
])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(getattr(feature_jobs, job)(spark, sf001), sf001, sql)


def test_odd_rows_keep_counts(spark, odd):
    apps = spark.read.parquet(f"{odd}/application_test.parquet").count()
    assert feature_jobs.inference_features(spark, odd).count() == apps
    cards = spark.read.parquet(f"{odd}/credit_card_balance.parquet")
    assert feature_jobs.card_month_ratios(spark, odd).count() == cards.count()


def test_missing_column_fails_fast(spark, tmp_path):
    from creditlens.sources.tables import MissingColumnsError, load_card_history
    path = str(tmp_path / "cards.parquet")
    spark.createDataFrame([(1, -1)], "SK_ID_CURR long, MONTHS_BALANCE int").write.parquet(path)
    with pytest.raises(MissingColumnsError) as err:
        load_card_history(spark, path, report=False)
    assert "amt_balance" in str(err.value) and "sk_dpd" in str(err.value)


def test_csv_source_reads_null_tokens(spark, tmp_path):
    from creditlens.sources.tables import load_card_history
    path = str(tmp_path / "cards_csv")
    # Made-up card rows with the text tokens a CSV export uses for missing values.
    rows = [("1", "10", "-1", "NA", "1000", "3", "0", "10", "10", "80"),
            ("2", "11", "-2", "250.5", "NaN", "null", "5", "", "1", "7")]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [
        "SK_ID_PREV", "SK_ID_CURR", "MONTHS_BALANCE", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL",
        "CNT_INSTALMENT_MATURE_CUM", "SK_DPD", "AMT_PAYMENT_TOTAL_CURRENT", "AMT_INST_MIN_REGULARITY",
        "AMT_RECEIVABLE_PRINCIPAL"])).write.option("header", True).csv(path)
    got = {r["sk_id_prev"]: r for r in load_card_history(spark, path, fmt="csv", report=False).collect()}
    assert got[1]["amt_balance"] is None and got[1]["months_balance"] == -1
    assert got[2]["amt_credit_limit_actual"] is None and got[2]["amt_payment_total_current"] is None
    assert got[2]["amt_balance"] == 250.5 and got[2]["sk_dpd"] == 5


def test_csv_predictions_sink(spark, sf0001, tmp_path):
    from creditlens.plans import scoring_jobs
    out = scoring_jobs.batch_inference(spark, sf0001, output=str(tmp_path / "pred"), fmt="csv")
    assert out.count() == spark.read.parquet(f"{sf0001}/application_test.parquet").count()
    assert "probability" in out.columns


def test_rollup_by_month_ends_at_the_rollup_and_ignores_later_months(spark, odd):
    from creditlens.plans import inputs
    cards = inputs.cards(spark, odd)
    by_month = feat.card_history_rollup_by_month(cards).cache()
    values = lambda df, cols: {r["sk_id_curr"]: [None if r[c] is None else round(float(r[c]), 6) for c in cols]
                               for r in df.collect()}
    cols = feat.HISTORY_COLUMNS
    assert values(by_month.where("as_of_month = -1"), cols) == values(feat.card_history_rollup(cards), cols)
    earlier = feat.card_history_rollup_by_month(cards.where("months_balance <= -12"))
    assert (values(by_month.where("as_of_month = -12"), cols)
            == values(earlier.where("as_of_month = -12"), cols))
