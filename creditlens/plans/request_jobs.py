"""Jobs over the log of scoring requests: validation, decisions, explanations
and the daily outcome report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import requests as rq
from creditlens.plans import inputs
from creditlens.plans.scoring_jobs import frozen_model, write_table
from creditlens.schema import DEFAULT_FEATURES, REQUEST_KEYS
from creditlens.session import work_dir


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "score_requests")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct (request_id, received_at) with its validation outcome."""
    log = request_log(spark, data_dir).dropDuplicates(["request_id", "received_at"])
    return rq.parse_requests(log).select("request_id", "received_at", "error", "missing_features",
                                         "invalid_features")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = rq.parse_requests(rq.distinct_requests(request_log(spark, data_dir)))
    return parsed.where(F.col("error").isNull())


def feature_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid request and required key: submitted value and configured role."""
    valid = _valid(spark, data_dir)
    entries = F.explode(F.array(*[
        F.struct(F.lit(k).alias("feature"), F.col(rq.model_feature(k)).alias("value"),
                 F.lit(DEFAULT_FEATURES.role_of(k)).alias("type")) for k in REQUEST_KEYS]))
    return valid.select("request_id", entries.alias("e")).select("request_id", "e.feature", "e.value", "e.type")


def risk_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid request: probability, decision at 0.42, verdict and percentage."""
    from creditlens.operators import trees
    model = frozen_model(spark, data_dir)
    scored = trees.score(_valid(spark, data_dir), model, keep=["request_id", *[
        rq.model_feature(k) for k in REQUEST_KEYS]], cutoff=rq.SERVING_THRESHOLD, inclusive=True)
    return scored.select("request_id", "probability", "prediction",
                         rq.verdict(F.col("prediction")).alias("verdict"),
                         F.round(F.col("probability") * 100, 1).alias("probability_pct"))


def _explained_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.score_and_explain(_valid(spark, data_dir), frozen_model(spark, data_dir))


def shap_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return _explained_valid(spark, data_dir).select("request_id", rq.shap_map().alias("shap_breakdown"))


def ranked_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.ranked_contributions(_explained_valid(spark, data_dir))


def score_requests(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Score the whole request log in one batch and write one response per request id."""
    parsed = rq.parse_requests(rq.distinct_requests(request_log(spark, data_dir)))
    out = rq.responses(rq.score_and_explain(parsed, frozen_model(spark, data_dir)))
    return write_table(out, output or f"{work_dir(spark)}/request_responses")


def _sent_day():
    return F.date_from_unix_date(F.floor(F.unix_micros("sent_at") / F.lit(86_400_000_000)).cast("int"))


def score_drift_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day sent and channel: requests, rejections, rejection rate, mean
    default probability and share decided high risk among valid requests.

    Watches the serving traffic: a channel whose rejection rate or mean score
    moves away from the others points at a client or population change.
    """
    from creditlens.operators import trees
    parsed = rq.parse_requests(rq.distinct_requests(request_log(spark, data_dir)))
    model = frozen_model(spark, data_dir)
    keep = ["sent_at", "channel", "error", *[rq.model_feature(k) for k in REQUEST_KEYS]]
    scored = trees.score(parsed, model, keep=keep, cutoff=rq.SERVING_THRESHOLD, inclusive=True)
    ok = F.col("error").isNull()
    return (scored.groupBy(_sent_day().alias("day"), "channel")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(~ok, True)).alias("rejected"),
                 F.avg(F.when(ok, F.col("probability"))).alias("mean_probability"),
                 F.avg(F.when(ok, F.col("prediction").cast("double"))).alias("high_risk_share"))
            .withColumn("rejection_rate", F.col("rejected") / F.col("requests"))
            .select("day", "channel", "requests", "rejected", "rejection_rate", "mean_probability",
                    "high_risk_share"))


def request_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC day they were sent and validation outcome."""
    parsed = rq.parse_requests(rq.distinct_requests(request_log(spark, data_dir)))
    return (parsed.select(_sent_day().alias("day"), F.coalesce("error", F.lit("ok")).alias("outcome"))
            .groupBy("day", "outcome").agg(F.count(F.lit(1)).alias("requests")))


# ---------------------------------------------------------------- DuckDB statements

_KEYS_SQL = ("['AMT_ANNUITY', 'AMT_INCOME_TOTAL', 'AMT_CREDIT', 'AMT_GOODS_PRICE', "
             "'EXT_SOURCE_1', 'EXT_SOURCE_2', 'EXT_SOURCE_3']")

_CHECK_SQL = f"""
j AS (SELECT * REPLACE (CASE WHEN json_valid(payload) THEN payload END AS payload) FROM r),
o AS (SELECT * REPLACE (CASE WHEN json_type(payload) = 'OBJECT' THEN payload END AS payload) FROM j),
p AS (SELECT *, coalesce(len(json_keys(payload)) > 0, false) AS usable FROM o),
c AS (
  SELECT *,
    CASE WHEN usable THEN list_filter({_KEYS_SQL}, lambda x: NOT list_contains(json_keys(payload), x)) END AS miss,
    CASE WHEN usable THEN list_filter({_KEYS_SQL}, lambda x: list_contains(json_keys(payload), x)
         AND json_type(payload, '$."' || x || '"') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL')) END AS inv
  FROM p
),
v AS (
  SELECT *, CASE WHEN NOT usable THEN 'No JSON payload provided'
                 WHEN len(miss) > 0 THEN 'Missing required features'
                 WHEN len(inv) > 0 THEN 'Invalid feature value' END AS error
  FROM c
)"""

# Validation outcome per distinct (request_id, received_at).
VALIDATE_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id, received_at) request_id, received_at, payload FROM score_requests),
{_CHECK_SQL}
SELECT request_id, received_at, error,
       CASE WHEN error = 'Missing required features' THEN miss ELSE []::VARCHAR[] END AS missing_features,
       CASE WHEN error = 'Invalid feature value' THEN inv ELSE []::VARCHAR[] END AS invalid_features
FROM v
"""

# Requests per UTC day sent and validation outcome.
REQUEST_REJECTION_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, sent_at, payload FROM score_requests),
{_CHECK_SQL}
SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, coalesce(error, 'ok') AS outcome, count(*) AS requests
FROM v GROUP BY ALL
"""

# Submitted value and role per valid request and required key.
FEATURE_BREAKDOWN_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, sent_at, payload FROM score_requests),
{_CHECK_SQL}
SELECT request_id, k AS feature, CAST(json_extract(payload, '$."' || k || '"') AS DOUBLE) AS value,
       'numeric' AS type
FROM v CROSS JOIN (SELECT unnest({_KEYS_SQL}) AS k) keys
WHERE error IS NULL
"""


def serve_score_requests(spark: SparkSession, data_dir: str, output: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Run the streaming server over the request log until it has caught up and
    return the responses it wrote (one per request id)."""
    from creditlens.session import fresh_dir
    from creditlens.streaming.serve import read_responses, serve

    base = fresh_dir(spark, "served_requests")
    output = output or f"{base}/responses"
    checkpoint = checkpoint or f"{base}/checkpoint"
    # A one-name glob makes the stream read exactly the request table's file(s)
    # inside the data folder.
    source = f"{data_dir.rstrip('/')}/{{score_requests.parquet}}"
    query = serve(spark, source, frozen_model(spark, data_dir), output, checkpoint, base_path=data_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_responses(spark, output)
