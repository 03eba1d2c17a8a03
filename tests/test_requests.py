import pytest
from pyspark.sql import functions as F

from creditlens.operators import requests as rq
from creditlens.plans import request_jobs as rj
from tests.compare import assert_same, rows_of

KEYS = ", ".join(f'"{k}": 1.5' for k in rq.REQUEST_KEYS)

# Payloads made up for the test.
PAYLOADS = [
    (1, "{" + KEYS + "}", None, [], []),
    (2, None, rq.NO_PAYLOAD, [], []),
    (3, "{}", rq.NO_PAYLOAD, [], []),
    (4, '{"AMT_ANNUITY": 1', rq.NO_PAYLOAD, [], []),
    (5, "[1, 2]", rq.NO_PAYLOAD, [], []),
    (6, '{"amt_annuity": 1.0}', rq.MISSING, list(rq.REQUEST_KEYS), []),
    (7, "{" + KEYS.replace('"AMT_CREDIT": 1.5', '"AMT_CREDIT": "1.5"') + "}", rq.INVALID, [], ["AMT_CREDIT"]),
    (8, "{" + KEYS.replace('"EXT_SOURCE_1": 1.5', '"EXT_SOURCE_1": null') + ', "note": "café"}', None, [], []),
    (9, "{" + KEYS.replace('"EXT_SOURCE_2": 1.5', '"EXT_SOURCE_2": true') + "}", rq.INVALID, [], ["EXT_SOURCE_2"]),
    (10, "{" + KEYS.replace('"AMT_ANNUITY": 1.5, ', "") + "}", rq.MISSING, ["AMT_ANNUITY"], []),
    (11, "{" + KEYS + ', "AMT_CREDIT": 7, "note": 1, "note": 2}', None, [], []),
]


def test_validation_cases(spark):
    df = spark.createDataFrame([(i, p) for i, p, *_ in PAYLOADS], "request_id long, payload string")
    got = {r["request_id"]: r for r in rq.parse_requests(df).collect()}
    for i, _, error, missing, invalid in PAYLOADS:
        assert got[i]["error"] == error, i
        assert list(got[i]["missing_features"]) == missing, i
        assert list(got[i]["invalid_features"]) == invalid, i
    assert got[8]["ext_source_1"] is None and got[8]["amt_annuity"] == 1.5
    assert got[11]["amt_credit"] == 7


@pytest.mark.parametrize("job,sql", [
    ("validate_requests", rj.VALIDATE_REQUESTS_SQL),
    ("request_rejection_summary", rj.REQUEST_REJECTION_SUMMARY_SQL),
    ("feature_breakdown", rj.FEATURE_BREAKDOWN_SQL),
])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(getattr(rj, job)(spark, sf001), sf001, sql)


def test_responses_and_breakdowns(spark, sf001):
    out = rj.score_requests(spark, sf001).collect()
    ids = spark.read.parquet(f"{sf001}/score_requests.parquet").select("request_id").distinct().count()
    assert len(out) == ids
    for r in out:
        if r["error"] is None:
            assert r["threshold"] == 0.42 and len(r["shap_breakdown"]) == 7
            assert r["prediction"] in (0, 1)
        else:
            assert r["probability"] is None and r["shap_breakdown"] is None
    verdicts = {r["request_id"]: r for r in rj.risk_verdict(spark, sf001).collect()}
    for r in out:
        if r["error"] is None:
            v = verdicts[r["request_id"]]
            assert round(v["probability"], 4) == pytest.approx(r["probability"])
            assert v["verdict"] == ("HIGH RISK" if v["probability"] >= 0.42 else "LOW RISK")


def test_ranked_contributions(spark, sf001):
    ranked = rj.ranked_contributions(spark, sf001)
    per = ranked.groupBy("request_id").agg(F.collect_list(F.struct("rank", "shap", "relative")).alias("r"))
    for row in per.limit(50).collect():
        items = sorted(row["r"], key=lambda x: x["rank"])
        assert [x["rank"] for x in items] == list(range(1, 8))
        mags = [abs(x["shap"]) for x in items]
        assert mags == sorted(mags, reverse=True)
        assert max(x["relative"] for x in items) in (0.0, pytest.approx(1.0))


def test_stream_equals_batch(spark, odd):
    streamed = rj.serve_score_requests(spark, odd).toPandas()
    batch = rj.score_requests(spark, odd).toPandas()
    assert rows_of(streamed, streamed.columns, 9) == rows_of(batch, batch.columns, 9)


def test_stream_restart_does_not_repeat(spark, sf0001, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = rj.serve_score_requests(spark, sf0001, output=out, checkpoint=ckpt).count()
    again = rj.serve_score_requests(spark, sf0001, output=out, checkpoint=ckpt).count()
    assert first == again


def test_score_drift_by_channel_agrees_with_requests(spark, sf001):
    drift = rj.score_drift_by_channel(spark, sf001)
    daily = {r["day"]: r["n"] for r in drift.groupBy("day").agg(F.sum("requests").alias("n")).collect()}
    summary = {r["day"]: r["n"] for r in rj.request_rejection_summary(spark, sf001)
               .groupBy("day").agg(F.sum("requests").alias("n")).collect()}
    assert daily == summary
    log = spark.read.parquet(f"{sf001}/score_requests.parquet").dropDuplicates(["request_id"])
    verdicts = rj.risk_verdict(spark, sf001).join(log, "request_id")
    day = F.to_date(F.col("sent_at"))
    want = {(r["d"], r["channel"]): r["m"] for r in verdicts.groupBy(day.alias("d"), "channel")
            .agg(F.avg("probability").alias("m")).collect()}
    for r in drift.collect():
        if r["mean_probability"] is not None:
            assert r["mean_probability"] == pytest.approx(want[(r["day"], r["channel"])])
        assert 0 <= r["rejection_rate"] <= 1


def test_very_late_request_is_answered_once(spark, sf0001, tmp_path):
    from creditlens.plans.request_jobs import frozen_model
    from creditlens.streaming import serve

    # Made-up requests: the third file brings one sent 100 hours before the others, and a retry.
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    late, sent = "2026-03-01 00:00:00", "2026-03-05 04:00:00"
    for i, rows in enumerate([[(1, sent)], [(2, sent)], [(3, late), (1, sent)]]):
        (spark.createDataFrame([(r, s, s, "web", '{"A": 1, "A": 2}') for r, s in rows],
                               "request_id long, sent_at string, received_at string, channel string, payload string")
         .selectExpr("request_id", "timestamp(sent_at) sent_at", "timestamp(received_at) received_at", "channel", "payload")
         .coalesce(1).write.parquet(f"{source}/part={i}"))
        serve.serve(spark, f"{source}/part=*", frozen_model(spark, sf0001), out, str(tmp_path / "ckpt")).awaitTermination()
    answers = serve.read_responses(spark, out).collect()
    assert sorted(r["request_id"] for r in answers) == [1, 2, 3]
    assert {r["error"] for r in answers} == {rq.MISSING}


def test_stream_over_an_empty_table(spark, sf0001, tmp_path):
    for name, rows in (("tree_nodes", 1 << 20), ("score_requests", 0)):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert rj.serve_score_requests(spark, str(tmp_path)).collect() == rj.score_requests(spark, str(tmp_path)).collect() == []
