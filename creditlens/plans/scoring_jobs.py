"""Scoring and explanation jobs with the frozen tree ensemble (``tree_nodes``).

Scores are computed by compiled Spark expressions; explanations (TreeSHAP)
by an Arrow-batched ``mapInPandas``.  The batch jobs write their predictions
under the session's work folder, replacing earlier output.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.operators import features as feat
from creditlens.operators import metrics as M
from creditlens.operators import trees
from creditlens.operators.sampling import fixed_sample as draw_fixed_sample
from creditlens.plans import inputs
from creditlens.schema import KEY, LABEL, SERVING_THRESHOLD
from creditlens.session import work_dir

log = logging.getLogger("creditlens")


def frozen_model(spark: SparkSession, data_dir: str) -> trees.TreeEnsemble:
    return trees.load_ensemble(inputs.table(spark, data_dir, "tree_nodes"))


def score_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, probability and the 0.5 decision for every application to score."""
    model = frozen_model(spark, data_dir)
    apps = inputs.applications(spark, data_dir, labelled=False)
    return trees.score(apps, model, keep=[KEY]).select(KEY, "margin", "probability", "prediction")


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df``, replacing earlier output, and read it back.

    ``fmt="csv"`` writes delimited text with a header; array, map, struct and
    vector columns, which text cannot hold, are left out.
    """
    if fmt == "csv":
        simple = [f.name for f in df.schema.fields
                  if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.UserDefinedType))]
        df.select(*simple).write.mode("overwrite").option("header", True).csv(path)
        return df.sparkSession.read.option("header", True).schema(df.select(*simple).schema).csv(path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def batch_inference(spark: SparkSession, data_dir: str, output: str | None = None,
                    threshold: float | None = SERVING_THRESHOLD, fmt: str = "parquet") -> DataFrame:
    """Featurise and score every application to score; write and summarise the predictions.

    The model and the inputs are checked before any work: a missing model
    folder or a missing required column raises at once.
    """
    model = frozen_model(spark, data_dir)
    apps = inputs.applications(spark, data_dir, labelled=False)
    cutoff = 0.5 if threshold is None else threshold
    features = feat.inference_features(apps, inputs.cards(spark, data_dir))
    scored = trees.score(features, model, price_logged=True, cutoff=cutoff, inclusive=True)
    predictions = scored.select(*features.columns, "probability", "prediction")
    path = output or f"{work_dir(spark)}/batch_predictions"
    result = write_table(predictions, path, fmt)
    summary = summarize_predictions(result).first()
    log.info("scored %s records, %s predicted positive (rate %s), mean probability %s",
             summary["total_records"], summary["predicted_positive"], summary["positive_rate"],
             summary["avg_probability"])
    return result


def summarize_predictions(predictions: DataFrame) -> DataFrame:
    """One row: records, predicted positives, positive rate and mean probability."""
    return predictions.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count(F.when(F.col("prediction") == 1, True)).alias("predicted_positive"),
        F.try_divide(F.count(F.when(F.col("prediction") == 1, True)).cast("double"),
                     F.count(F.lit(1))).alias("positive_rate"),
        F.avg("probability").alias("avg_probability"))


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    model = frozen_model(spark, data_dir)
    features = feat.inference_features(inputs.applications(spark, data_dir, labelled=False),
                                       inputs.cards(spark, data_dir))
    scored = trees.score(features, model, price_logged=True, cutoff=SERVING_THRESHOLD, inclusive=True)
    return summarize_predictions(scored)


def score_labelled_applications(spark: SparkSession, data_dir: str,
                                output: str | None = None) -> DataFrame:
    """Every labelled application scored at the serving threshold beside its label."""
    model = frozen_model(spark, data_dir)
    features = feat.feature_table(inputs.applications(spark, data_dir), inputs.cards(spark, data_dir))
    scored = trees.score(features, model, price_logged=True, cutoff=SERVING_THRESHOLD, inclusive=True)
    cols = [c for c in features.columns if c != LABEL]
    out = scored.select(*cols, "probability", "prediction", F.col(LABEL).alias("actual"))
    return write_table(out, output or f"{work_dir(spark)}/labelled_predictions")


def frozen_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, average precision, metrics at 0.5 and 0.42 and the F1-best threshold."""
    model = frozen_model(spark, data_dir)
    apps = inputs.applications(spark, data_dir)
    scored = (trees.score(apps, model, keep=[KEY, LABEL])
              .select(F.lit("all").alias("g"), F.col(LABEL).alias("actual"), "probability")).cache()
    g = ["g"]
    cum = M.cumulative(M.score_counts(scored, g), g).cache()
    auc = M.roc_auc(cum, g).select("g", "auc")
    ap = M.average_precision(cum, g)
    best = M.best_threshold(cum, g).select(
        "g", F.col("threshold").alias("best_threshold"), F.col("f1").alias("best_f1"))
    at050 = M.confusion(scored, g, cutoff=0.5).select(
        "g", "n", *[F.col(c).alias(f"{c}_050") for c in ("precision", "recall", "f1")])
    at042 = M.confusion(scored, g, cutoff=SERVING_THRESHOLD, inclusive=True).select(
        "g", *[F.col(c).alias(f"{c}_042") for c in ("precision", "recall", "f1")])
    row = at050.join(at042, "g").join(auc, "g").join(ap, "g").join(best, "g")
    return row.select(F.col("n").alias("rows"), "auc", "ap", "precision_050", "recall_050", "f1_050",
                      "precision_042", "recall_042", "f1_042", "best_threshold", "best_f1")


def _distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    # Rows sharing an applicant id are copies of one application.
    return inputs.applications(spark, data_dir, labelled=False).dropDuplicates([KEY])


def tree_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct applicant to score and model feature: input value and SHAP value."""
    model = frozen_model(spark, data_dir)
    return trees.explain_long(_distinct_applicants(spark, data_dir), model, [KEY])


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute SHAP value per feature over all distinct applicants to score."""
    long = tree_shap(spark, data_dir)
    means = long.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    # One row per model feature: this window is model-sized.
    return means.withColumn("rank", F.rank().over(Window.orderBy(F.col("mean_abs_shap").desc()))
                            .cast("int"))


def top_features(names: list[str], shap_col: str = "shap", k: int = 3):
    """The ``k`` feature names with the largest |shap|, ties by name, zeros left out."""
    pairs = F.arrays_zip(F.array(*[F.lit(n) for n in names]).alias("f"), F.col(shap_col).alias("s"))
    nonzero = F.filter(pairs, lambda p: p["s"] != 0)

    def compare(a, b):
        left, right = F.abs(a["s"]), F.abs(b["s"])
        return (F.when(left > right, F.lit(-1)).when(left < right, F.lit(1))
                .when(a["f"] < b["f"], F.lit(-1)).when(a["f"] > b["f"], F.lit(1)).otherwise(F.lit(0)))

    ordered = F.array_sort(nonzero, compare)
    return F.transform(F.slice(ordered, 1, k), lambda p: p["f"])


def applicant_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct applicant to score: probability, decision, verdict, top three drivers."""
    model = frozen_model(spark, data_dir)
    apps = _distinct_applicants(spark, data_dir)
    scored = trees.score(apps, model, keep=[KEY, *model.features],
                         cutoff=SERVING_THRESHOLD, inclusive=True)
    explained = trees.explain(scored, model, [KEY, "probability", "prediction"])
    return explained.select(
        KEY, "probability", "prediction",
        F.when(F.col("prediction") == 1, F.lit("HIGH RISK")).otherwise(F.lit("LOW RISK")).alias("verdict"),
        top_features(model.features).alias("top_features"))


def shap_summary(spark: SparkSession, data_dir: str, size: int = 1000, seed: int = 42) -> DataFrame:
    """SHAP values beside model inputs for the fixed sample of labelled applications."""
    model = frozen_model(spark, data_dir)
    apps = inputs.applications(spark, data_dir)
    chosen = draw_fixed_sample(apps, size=size, seed=seed)
    sample = apps.join(chosen, on=KEY, how="left_semi")
    return trees.explain_long(sample, model, [KEY])


# DuckDB statement of the frozen-model margin per application to score (walks
# every tree with a recursive query; the model's seven inputs are listed).
_INPUTS = """
  SELECT row_number() OVER () AS rid, sk_id_curr,
         CASE WHEN isnan(amt_annuity) THEN NULL ELSE amt_annuity END AS amt_annuity,
         CASE WHEN isnan(amt_income_total) THEN NULL ELSE amt_income_total END AS amt_income_total,
         CASE WHEN isnan(amt_credit) THEN NULL ELSE amt_credit END AS amt_credit,
         CASE WHEN isnan(amt_goods_price) THEN NULL WHEN amt_goods_price > 0 THEN ln(amt_goods_price) END AS amt_goods_price,
         CASE WHEN isnan(ext_source_1) THEN NULL ELSE ext_source_1 END AS ext_source_1,
         CASE WHEN isnan(ext_source_2) THEN NULL ELSE ext_source_2 END AS ext_source_2,
         CASE WHEN isnan(ext_source_3) THEN NULL ELSE ext_source_3 END AS ext_source_3
  FROM {table}"""

_WALK = """
WITH RECURSIVE a AS ({inputs}),
walk AS (
  SELECT a.rid, t.tree_id, 0 AS node_id FROM a CROSS JOIN (SELECT DISTINCT tree_id FROM tree_nodes) t
  UNION ALL
  SELECT w.rid, w.tree_id,
         CASE WHEN v.x IS NULL THEN CASE WHEN n.default_left THEN n.left_child ELSE n.right_child END
              WHEN v.x <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w
  JOIN tree_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN a ON a.rid = w.rid
  CROSS JOIN LATERAL (SELECT CASE n.feature
       WHEN 'amt_annuity' THEN a.amt_annuity WHEN 'amt_income_total' THEN a.amt_income_total
       WHEN 'amt_credit' THEN a.amt_credit WHEN 'amt_goods_price' THEN a.amt_goods_price
       WHEN 'ext_source_1' THEN a.ext_source_1 WHEN 'ext_source_2' THEN a.ext_source_2
       WHEN 'ext_source_3' THEN a.ext_source_3 END AS x) v
  WHERE n.feature IS NOT NULL
),
m AS (
  SELECT w.rid, sum(n.leaf_value) AS margin
  FROM walk w JOIN tree_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL GROUP BY w.rid
)"""

# Frozen-model margin, probability and 0.5 decision per application to score.
SCORE_FEATURE_TABLE_SQL = _WALK.format(inputs=_INPUTS.format(table="application_test")) + """
SELECT a.sk_id_curr, m.margin, 1 / (1 + exp(-m.margin)) AS probability,
       CASE WHEN 1 / (1 + exp(-m.margin)) > 0.5 THEN 1 ELSE 0 END AS prediction
FROM a JOIN m USING (rid)
"""

# One-row summary of scoring every application to score at 0.42.
PREDICTION_SUMMARY_SQL = _WALK.format(inputs=_INPUTS.format(table="application_test")) + """
SELECT count(*) AS total_records,
       count(*) FILTER (WHERE 1 / (1 + exp(-m.margin)) >= 0.42) AS predicted_positive,
       count(*) FILTER (WHERE 1 / (1 + exp(-m.margin)) >= 0.42) / count(*) AS positive_rate,
       avg(1 / (1 + exp(-m.margin))) AS avg_probability
FROM a JOIN m USING (rid)
"""
