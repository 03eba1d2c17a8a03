"""Scoring requests: validation, inputs, decisions and explanations.

A request carries a JSON object with the seven model inputs under upper-case
keys.  Payloads are parsed with Spark's VARIANT functions, which keep the JSON
type of every value, so a number, a numeric string, a boolean and a JSON null
are told apart without Python.  Validation never fails a job: a bad request
gets an error row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.operators import trees
from creditlens.schema import DEFAULT_FEATURES, REQUEST_KEYS, SERVING_THRESHOLD, FeatureSpec
from creditlens.session import setting

NO_PAYLOAD = "No JSON payload provided"
MISSING = "Missing required features"
INVALID = "Invalid feature value"
NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
HIGH_RISK = "HIGH RISK"
LOW_RISK = "LOW RISK"

#: Read when a parsing expression is built.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

RESPONSE_SCHEMA = (
    "request_id long, error string, missing_features array<string>, invalid_features array<string>, prediction int, "
    "probability double, threshold double, feature_breakdown map<string, struct<value: double, type: string>>, "
    "shap_breakdown map<string, double>")


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def model_feature(key: str) -> str:
    """Payload key AMT_X feeds model input amt_x."""
    return key.lower()


def parse_requests(df: DataFrame, keys: Sequence[str] = REQUEST_KEYS,
                   payload_col: str = "payload") -> DataFrame:
    """Adds ``error``, ``missing_features``, ``invalid_features`` and one double
    column per key (named like the model input) holding the submitted number.

    The error is the first that applies: no usable JSON object (NULL, not
    JSON, not an object, or empty); a required key absent; a required value
    that is neither a JSON number nor null.  Each list holds the offending keys
    of its error, in key order.  Keys are matched exactly; extra keys are ignored,
    and the last value of a repeated key counts.
    """
    with setting(df.sparkSession, REPEATED_KEYS, "true"):
        return _parsed(df, keys, payload_col)


def _parsed(df: DataFrame, keys: Sequence[str], payload_col: str) -> DataFrame:
    payload = F.col(payload_col)
    variant = F.try_parse_json(payload)
    present_keys = F.json_object_keys(payload)
    usable = variant.isNotNull() & present_keys.isNotNull() & (F.size(present_keys) > 0)
    checks = []
    for k in keys:
        value = F.variant_get(variant, _path(k), "variant")
        kind = F.schema_of_variant(value)
        present = F.array_contains(present_keys, F.lit(k))
        number = kind.rlike(NUMERIC_TYPES)
        valid = number | (kind == "VOID")
        checks.append((k, present, valid, number))
    missing = F.filter(F.array(*[F.when(~p, F.lit(k)) for k, p, _, _ in checks]),
                       lambda x: x.isNotNull())
    invalid = F.filter(F.array(*[F.when(p & ~v, F.lit(k)) for k, p, v, _ in checks]),
                       lambda x: x.isNotNull())
    empty = F.array().cast("array<string>")
    staged = df.select("*", usable.alias("_usable"), missing.alias("_missing"), invalid.alias("_invalid"),
                       *[F.when(n, F.try_variant_get(variant, _path(k), "double")).alias(model_feature(k))
                         for k, _, _, n in checks])
    usable_c, miss_c, inv_c = F.col("_usable"), F.col("_missing"), F.col("_invalid")
    error = (F.when(~usable_c, F.lit(NO_PAYLOAD))
             .when(F.size(miss_c) > 0, F.lit(MISSING))
             .when(F.size(inv_c) > 0, F.lit(INVALID)))
    return (staged
            .withColumn("error", error)
            .withColumn("missing_features", F.when(F.col("error") == MISSING, miss_c).otherwise(empty))
            .withColumn("invalid_features", F.when(F.col("error") == INVALID, inv_c).otherwise(empty))
            .drop("_usable", "_missing", "_invalid"))


def distinct_requests(df: DataFrame) -> DataFrame:
    """One row per request id; retries and repeats carry the same payload."""
    return df.dropDuplicates(["request_id"])


def verdict(prediction: Column) -> Column:
    return F.when(prediction == 1, F.lit(HIGH_RISK)).otherwise(F.lit(LOW_RISK))


def feature_breakdown_map(keys: Sequence[str] = REQUEST_KEYS,
                          spec: FeatureSpec = DEFAULT_FEATURES) -> Column:
    """Map from each key to (submitted value, configured role)."""
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]),
        F.array(*[F.struct(F.col(model_feature(k)).alias("value"), F.lit(spec.role_of(k)).alias("type"))
                  for k in keys]))


def shap_map(keys: Sequence[str] = REQUEST_KEYS, shap_col: str = "shap", places: int = 4) -> Column:
    """Map from each key to its SHAP value rounded half away from zero."""
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]),
                             F.transform(F.col(shap_col), lambda s: F.round(s, places)))


def ranked_contributions(explained: DataFrame, keys: Sequence[str] = REQUEST_KEYS,
                         shap_col: str = "shap") -> DataFrame:
    """Per request and key: rank by |shap| (ties in key order), direction and size
    relative to the largest |shap| of the request (0 when all are 0).

    Ranking sorts each request's seven values in place; nothing is shuffled.
    """
    entries = F.transform(F.arrays_zip(F.array(*[F.lit(k) for k in keys]).alias("feature"),
                                       F.col(shap_col).alias("shap"),
                                       F.sequence(F.lit(0), F.lit(len(keys) - 1)).alias("pos")),
                          lambda e: e)

    def compare(a, b):
        left, right = F.abs(a["shap"]), F.abs(b["shap"])
        return (F.when(left > right, F.lit(-1)).when(left < right, F.lit(1))
                .when(a["pos"] < b["pos"], F.lit(-1)).when(a["pos"] > b["pos"], F.lit(1))
                .otherwise(F.lit(0)))

    largest = F.array_max(F.transform(F.col(shap_col), lambda s: F.abs(s)))
    ordered = explained.select("request_id", largest.alias("_largest"),
                               F.posexplode(F.array_sort(entries, compare)).alias("_rank", "e"))
    return ordered.select(
        "request_id", F.col("e.feature").alias("feature"), (F.col("_rank") + 1).cast("int").alias("rank"),
        F.col("e.shap").alias("shap"),
        F.when(F.col("e.shap") >= 0, F.lit("increases risk")).otherwise(F.lit("decreases risk"))
        .alias("direction"),
        F.when(F.col("_largest") > 0, F.abs(F.col("e.shap")) / F.col("_largest")).otherwise(F.lit(0.0))
        .alias("relative"))


def score_and_explain(parsed: DataFrame, ensemble: trees.TreeEnsemble,
                      keys: Sequence[str] = REQUEST_KEYS) -> DataFrame:
    """Adds margin, probability, prediction (>= serving threshold) and the SHAP
    array (key order) to parsed requests.  Rejected rows are scored too, but
    their results are masked by the callers; one pass, no join."""
    order = [model_feature(k) for k in keys]
    extra = [f for f in ensemble.features if f not in order]
    if extra:
        raise ValueError(f"model inputs not carried by requests: {extra}")
    keep = ["request_id", "error", "missing_features", "invalid_features", *order]
    scored = trees.score(parsed, ensemble, keep=keep, cutoff=SERVING_THRESHOLD, inclusive=True)
    return trees.explain(scored, ensemble, [*keep, "margin", "probability", "prediction"],
                         feature_order=order)


def responses(explained: DataFrame, keys: Sequence[str] = REQUEST_KEYS,
              spec: FeatureSpec = DEFAULT_FEATURES) -> DataFrame:
    """One response per request: the error fields, or the decision and breakdowns."""
    ok = F.col("error").isNull()
    return explained.select(
        "request_id", "error", "missing_features", "invalid_features",
        F.when(ok, F.col("prediction")).alias("prediction"),
        F.when(ok, F.round("probability", 4)).alias("probability"),
        F.when(ok, F.lit(SERVING_THRESHOLD)).alias("threshold"),
        F.when(ok, feature_breakdown_map(keys, spec)).alias("feature_breakdown"),
        F.when(ok, shap_map(keys)).alias("shap_breakdown"))
