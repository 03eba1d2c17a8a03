"""Jobs that tell how far a model can be trusted, and which one to use: comparing logged
models, turning scores into probabilities, comparing decisions between groups of
applicants, and retraining."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions.prefix import running_totals
from creditlens.operators import metrics as M
from creditlens.operators import models, sampling, trees
from creditlens.plans import inputs
from creditlens.plans.evaluation_jobs import logged_scores
from creditlens.plans.scoring_jobs import frozen_model
from creditlens.plans.training_jobs import PARALLEL_FITS, prepared
from creditlens.schema import KEY, LABEL, SERVING_THRESHOLD
from creditlens.session import fresh_dir, work_dir

VERSION = "model_version"
PAIR = ["model_a", "model_b"]
CONFIDENCE = 1.96  # standard errors on either side of a difference that chance explains in 95 % of cases
AUC_TOLERANCE = 1e-6


# ---------------------------------------------------------------- comparing models

def compare_models(scores: DataFrame) -> DataFrame:
    """Whether one of two models ranks defaults better on the applicants both scored.

    ``scores`` has ``model_version``, ``sk_id_curr``, ``probability`` and ``actual``, one row
    per model and applicant.  The standard error of the difference between two AUCs comes
    from placements: the share of the other class that a model ranks on the right side of an
    applicant.  Both models rank the same applicants, so their placements are subtracted
    applicant by applicant.
    """
    scores = scores.select(VERSION, KEY, "actual", "probability")
    first, second = (scores.withColumnsRenamed({VERSION: f"model_{m}", "probability": f"score_{m}"}) for m in "ab")
    both = first.join(second, [KEY, "actual"]).where("model_a < model_b")
    side = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(f"score_{m}").alias("probability"))
                               for m in "ab"])).alias("s")
    group = [*PAIR, "model"]
    counts = M.score_counts(both.select(*PAIR, "actual", side).select(*PAIR, "actual", "s.*"), group)
    totals = running_totals(counts, group, "score", ["pos", "neg"], descending=False)
    # Of equal scores, half count as lower.
    placements = totals.select(
        *group, "score", M.ratio(F.col("cum_neg") - F.col("neg") / 2, F.col("total_neg")).alias("of_default"),
        M.ratio(F.col("total_pos") - F.col("cum_pos") + F.col("pos") / 2, F.col("total_pos")).alias("of_other"))
    is_default = F.col("actual") == 1
    for m in "ab":
        both = (both.join(placements.where(F.col("model") == m).drop("model").withColumnRenamed("score", f"score_{m}"),
                          [*PAIR, f"score_{m}"])
                .withColumn(f"placement_{m}", F.when(is_default, F.col("of_default")).otherwise(F.col("of_other")))
                .drop("of_default", "of_other"))
    difference = F.col("placement_a") - F.col("placement_b")
    others = F.col("applicants") - F.col("defaults")
    error = F.when((F.col("defaults") > 1) & (others > 1),
                   F.round(F.sqrt(F.col("v1") / F.col("defaults") + F.col("v0") / others), 9))
    gap = F.col("auc_a") - F.col("auc_b")
    better = F.when(F.abs(gap) > CONFIDENCE * F.col("standard_error") + AUC_TOLERANCE,
                    F.when(gap > 0, F.col("model_a")).otherwise(F.col("model_b")))
    return (both.groupBy(*PAIR)
            .agg(F.count("*").alias("applicants"), F.count(F.when(is_default, True)).alias("defaults"),
                 *[F.avg(F.when(is_default, F.col(f"placement_{m}"))).alias(f"auc_{m}") for m in "ab"],
                 F.var_samp(F.when(is_default, difference)).alias("v1"),
                 F.var_samp(F.when(~is_default, difference)).alias("v0"))
            .withColumn("standard_error", error)
            .select(*PAIR, "applicants", "defaults", "auc_a", "auc_b", "standard_error", better.alias("better")))


def compare_logged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two logged model versions: does one rank defaults better on the same
    applicants, or may the difference be chance?"""
    return compare_models(logged_scores(spark, data_dir))


# ---------------------------------------------------------------- calibration

def fit_curves(scores: DataFrame) -> DataFrame:
    """``(model_version, probability, calibrated_probability)``: the corners of each version's
    rising curve with the least squared error, fitted on ``probability`` and ``actual``.

    The fits read one row per distinct score.  A curve's levels are different shares of
    defaults, each over its own rows, so their number grows with n^(2/3) at the most, and
    a curve fits on the driver.
    """
    rows = F.col("pos") + F.col("neg")
    counts = M.score_counts(scores, [VERSION]).select(
        VERSION, "score", (F.col("pos") / rows).alias("share"), rows.cast("double").alias("rows")).persist()
    regression = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="rows")

    def fit(version: str) -> pd.DataFrame:
        model = regression.fit(counts.where(F.col(VERSION).eqNullSafe(version)))
        return pd.DataFrame({VERSION: version, "probability": model.boundaries.toArray(),
                             "calibrated_probability": model.predictions.toArray()})

    versions = [r[VERSION] for r in counts.select(VERSION).distinct().collect()]
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        curves = list(pool.map(fit, versions))
    counts.unpersist()
    schema = f"{VERSION} string, probability double, calibrated_probability double"
    spark = scores.sparkSession
    return spark.createDataFrame(pd.concat(curves), schema) if curves else spark.createDataFrame([], schema)


def calibrate(scores: DataFrame, curves: DataFrame) -> DataFrame:
    """Adds ``calibrated_probability``, the version's curve at ``probability``: straight between
    corners, level outside them, NULL for a version without a curve."""
    corners = {version: (c["probability"].to_numpy(), c["calibrated_probability"].to_numpy())
               for version, c in curves.toPandas().sort_values("probability").groupby(VERSION, dropna=False)}
    shared = scores.sparkSession.sparkContext.broadcast(corners)

    @F.pandas_udf("double")
    def on_curve(version: pd.Series, probability: pd.Series) -> pd.Series:
        out = pd.Series(np.nan, index=version.index)
        for name, x in probability.groupby(version):
            if name in shared.value:
                at, level = shared.value[name]
                # Rounding must not lift a value over the next corner.
                above = level[np.minimum(np.searchsorted(at, x), len(at) - 1)]
                out[x.index] = np.minimum(np.interp(x, at, level), above)
        return out

    return scores.withColumn("calibrated_probability", F.nanvl(on_curve(VERSION, "probability"), F.lit(None)))


def calibrate_scores(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Each held-out logged score as a probability that matches observed default rates.

    Curves are fitted on the train split's out-of-fold scores and written under ``output``,
    for use on later scores with ``calibrate``.
    """
    scores = logged_scores(spark, data_dir)
    path = output or f"{fresh_dir(spark, 'calibration')}/curves"
    fit_curves(scores.where("data_split = 'train'")).write.parquet(path)
    held_out = scores.where("data_split = 'test'").select(VERSION, KEY, "probability", "actual")
    return calibrate(held_out, spark.read.parquet(path))


# ---------------------------------------------------------------- decisions between groups

def compare_groups(scored: DataFrame, levels: dict[str, Column], threshold: float = SERVING_THRESHOLD) -> DataFrame:
    """How often applicants of each group default, and how often they are held to be high
    risk, rightly or wrongly.

    ``scored`` has ``target`` and ``probability``; ``levels`` names the attributes, each an
    expression that gives a row's group.  Nulls are a group of their own.
    """
    entries = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), level.cast("string").alias("level"))
                                  for a, level in levels.items()])).alias("e")
    high = (F.col("probability") >= threshold).cast("double")
    defaulted = F.col(LABEL) == 1
    groups = (scored.select(LABEL, "probability", entries).groupBy("e.attribute", "e.level")
              .agg(F.count("*").alias("applicants"), F.avg(defaulted.cast("double")).alias("default_rate"),
                   F.avg("probability").alias("mean_probability"), F.avg(high).alias("high_risk_rate"),
                   F.avg(F.when(F.col(LABEL) == 0, high)).alias("false_alarm_rate"),
                   F.avg(F.when(defaulted, 1 - high)).alias("missed_default_rate")))
    approved = 1 - F.col("high_risk_rate")
    # One row per group in each window.
    most = F.max(approved).over(Window.partitionBy("attribute"))
    return groups.withColumn("approval_ratio", F.try_divide(approved, most))


def decision_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frozen model's decisions by gender, family status and decade of age."""
    scored = trees.score(inputs.applications(spark, data_dir), frozen_model(spark, data_dir),
                         keep=[LABEL, "code_gender", "name_family_status", "days_birth"])
    return compare_groups(scored, {"code_gender": F.col("code_gender"), "name_family_status": F.col("name_family_status"),
                                   "age": F.expr("10 * (abs(days_birth) div 3650)")})


# ---------------------------------------------------------------- retraining

def save_if_better(model, auc: dict, path: str) -> bool:
    """Save ``model`` at ``path`` if its AUC, ``auc['retrained']``, is above ``auc['frozen']``."""
    better = None not in (auc["frozen"], auc["retrained"]) and auc["retrained"] > auc["frozen"]
    if better:
        models.save(model, path)
    return better


def retrain_and_select(spark: SparkSession, data_dir: str, settings: dict | None = None,
                       output: str | None = None) -> DataFrame:
    """Retrain the shipped model, compare it with the frozen one on the same held-out
    applicants, and keep the one with the higher AUC.

    The retrained model is saved at ``output``, with its preprocessing, only when it is
    selected; otherwise a model saved there before stays as it is.  A failing save raises.
    """
    data = prepared(spark, data_dir)
    pipeline, _ = models.build_pipeline("lightgbm", settings or models.SHIPPED_SETTINGS)
    model = models.fit(pipeline, data.where("split = 'train'"))
    retrained = models.predict(model, data.where("split = 'test'"), [LABEL])
    held_out = sampling.stratified_split(inputs.applications(spark, data_dir), 0.2, 101).where("split = 'test'")
    frozen = trees.score(held_out, frozen_model(spark, data_dir), keep=[LABEL])
    scores = [s.select(F.lit(name).alias("model"), F.col(LABEL).alias("actual"), "probability")
              for name, s in (("frozen", frozen), ("retrained", retrained))]
    ranked = M.cumulative(M.score_counts(scores[0].unionByName(scores[1]), ["model"]), ["model"]).checkpoint()
    data.unpersist()
    report = (M.roc_auc(ranked, ["model"]).join(M.average_precision(ranked, ["model"]), "model")
              .select("model", (F.col("positives") + F.col("negatives")).alias("rows"),
                      F.col("positives").alias("defaults"), "auc", "ap"))
    auc = {r["model"]: r["auc"] for r in report.collect()}
    better = save_if_better(model, auc, output or f"{work_dir(spark)}/selected_model")
    return report.withColumn("selected", F.col("model") == F.lit("retrained" if better else "frozen"))


# ---------------------------------------------------------------- DuckDB statements

# For every two model versions: AUCs on the same applicants, and the standard error of their difference.
COMPARE_LOGGED_MODELS_SQL = """
WITH p AS (SELECT DISTINCT ON (model_version, sk_id_curr) * FROM prediction_log
           WHERE probability IS NOT NULL AND NOT isnan(probability)),
b AS (SELECT a.model_version AS model_a, b.model_version AS model_b, a.actual = 1 AS d,
             a.probability AS pa, b.probability AS pb
      FROM p a JOIN p b ON a.sk_id_curr = b.sk_id_curr AND a.actual = b.actual AND a.model_version < b.model_version),
r AS (SELECT *, count(*) FILTER (NOT d) OVER pair AS n0, count(*) FILTER (d) OVER pair AS n1,
             CASE WHEN d THEN count(*) FILTER (NOT d) OVER upto_a - count(*) FILTER (NOT d) OVER at_a / 2
                  ELSE count(*) FILTER (d) OVER pair - count(*) FILTER (d) OVER upto_a + count(*) FILTER (d) OVER at_a / 2 END AS ra,
             CASE WHEN d THEN count(*) FILTER (NOT d) OVER upto_b - count(*) FILTER (NOT d) OVER at_b / 2
                  ELSE count(*) FILTER (d) OVER pair - count(*) FILTER (d) OVER upto_b + count(*) FILTER (d) OVER at_b / 2 END AS rb
      FROM b WINDOW pair AS (PARTITION BY model_a, model_b),
        upto_a AS (PARTITION BY model_a, model_b ORDER BY pa), at_a AS (PARTITION BY model_a, model_b, pa),
        upto_b AS (PARTITION BY model_a, model_b ORDER BY pb), at_b AS (PARTITION BY model_a, model_b, pb)),
v AS (SELECT *, ra / nullif(if(d, n0, n1), 0) AS va, rb / nullif(if(d, n0, n1), 0) AS vb FROM r),
g AS (SELECT model_a, model_b, count(*) AS applicants, count(*) FILTER (d) AS defaults,
             avg(va) FILTER (d) AS auc_a, avg(vb) FILTER (d) AS auc_b,
             round(sqrt(var_samp(va - vb) FILTER (d) / count(*) FILTER (d)
                        + var_samp(va - vb) FILTER (NOT d) / count(*) FILTER (NOT d)), 9) AS standard_error
      FROM v GROUP BY ALL)
SELECT *, CASE WHEN abs(auc_a - auc_b) > 1.96 * standard_error + 0.000001
               THEN if(auc_a > auc_b, model_a, model_b) END AS better
FROM g
"""
