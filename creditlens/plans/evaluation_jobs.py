"""Evaluation jobs over the log of past model scores with observed outcomes.

Each logged (model_version, applicant) pair counts once; rows without a
probability are dropped.  Metrics are grouped by model version and data split
(or cross-validation fold), so all models are evaluated in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.operators import metrics as M
from creditlens.plans import inputs
from creditlens.session import work_dir

GROUP = ["model_version", "data_split"]
FOLD_GROUP = ["model_version", "cv_fold"]
CV_FOLDS = 5


def logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct logged scores: one row per (model_version, sk_id_curr) with a probability."""
    log = inputs.table(spark, data_dir, "prediction_log")
    return (log.where(F.col("probability").isNotNull() & ~F.isnan("probability"))
            .dropDuplicates(["model_version", "sk_id_curr"]))


def _cumulative(df: DataFrame, group) -> DataFrame:
    return M.cumulative(M.score_counts(df, group), group)


def classification_metrics(spark: SparkSession, data_dir: str, cutoff: float = 0.5) -> DataFrame:
    return M.confusion(logged_scores(spark, data_dir), GROUP, cutoff=cutoff)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc(_cumulative(logged_scores(spark, data_dir), GROUP), GROUP)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_curve(_cumulative(logged_scores(spark, data_dir), GROUP), GROUP)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pr_curve(_cumulative(logged_scores(spark, data_dir), GROUP), GROUP)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.average_precision(_cumulative(logged_scores(spark, data_dir), GROUP), GROUP)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.threshold_table(_cumulative(logged_scores(spark, data_dir), GROUP), GROUP)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.best_threshold(_cumulative(logged_scores(spark, data_dir), GROUP), GROUP)


def train_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 at 0.5 and exact AUC per model and split."""
    scores = logged_scores(spark, data_dir).where(F.col("data_split").isin("train", "test"))
    metrics = M.confusion(scores, GROUP).select(*GROUP, "accuracy", "precision", "recall", "f1")
    auc = M.roc_auc(_cumulative(scores, GROUP), GROUP).select(*GROUP, "auc")
    return metrics.join(auc, on=GROUP, how="left")


def _fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return (logged_scores(spark, data_dir)
            .where((F.col("data_split") == "train") & F.col("cv_fold").isNotNull()))


def cv_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version and held-out fold: rows, AUC and metrics at 0.5."""
    scores = _fold_scores(spark, data_dir)
    metrics = M.confusion(scores, FOLD_GROUP).select(*FOLD_GROUP, "n", "precision", "recall", "f1")
    auc = M.roc_auc(_cumulative(scores, FOLD_GROUP), FOLD_GROUP).select(*FOLD_GROUP, "auc")
    return (metrics.join(auc, on=FOLD_GROUP, how="left")
            .select(*FOLD_GROUP, "n", "auc", "precision", "recall", "f1"))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation over folds of AUC, F1, precision and recall."""
    folds = cv_fold_metrics(spark, data_dir)
    metrics = ["auc", "f1", "precision", "recall"]
    long = folds.select("model_version", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])).alias("m"))
    return (long.groupBy("model_version", F.col("m.metric").alias("metric"))
            .agg(F.count("m.value").alias("folds"), F.avg("m.value").alias("mean"),
                 F.stddev_pop("m.value").alias("std")))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.approx_roc_auc(logged_scores(spark, data_dir), GROUP)


def approx_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.approx_threshold_sweep(logged_scores(spark, data_dir), GROUP)


def trial_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version (one trial): fold AUCs, their mean, deviation and rank."""
    folds = cv_fold_metrics(spark, data_dir).select("model_version", "cv_fold", "auc")
    # A version with scores that was never held out keeps its row, without fold scores.
    versions = logged_scores(spark, data_dir).select("model_version").distinct()
    wide = (versions.join(folds, "model_version", "left").groupBy("model_version")
            .agg(*[F.max(F.when(F.col("cv_fold") == k, F.col("auc"))).alias(f"split{k}_test_score")
                   for k in range(CV_FOLDS)],
                 F.avg("auc").alias("mean_test_score"), F.stddev_pop("auc").alias("std_test_score")))
    # One row per trial: this window is trial-sized, not data-sized.
    ranked = wide.withColumn("rank_test_score", F.rank().over(
        Window.orderBy(F.col("mean_test_score").desc_nulls_last())).cast("int"))
    return ranked


def trial_summary(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The trial table, written best rank first as CSV with a header."""
    table = trial_table(spark, data_dir).orderBy("rank_test_score", "model_version")
    path = output or f"{work_dir(spark)}/trial_summary"
    table.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return table


def top_trials(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` trials with the largest mean test score."""
    table = trial_table(spark, data_dir)
    order = [F.col("mean_test_score").desc_nulls_last(), F.col("model_version").asc()]
    top = table.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "model_version", "mean_test_score", "std_test_score", "rank_test_score")


# ---------------------------------------------------------------- DuckDB statements
# Written independently of the Spark plans: AUC by brute-force pair counting,
# threshold counts by a join of each threshold with the group's rows.

_DISTINCT_SCORES = """
s AS (
  SELECT DISTINCT ON (model_version, sk_id_curr) * FROM prediction_log
  WHERE probability IS NOT NULL AND NOT isnan(probability)
)"""

# Confusion counts and rates at probability > 0.5 per model version and split.
CLASSIFICATION_METRICS_SQL = f"""
WITH {_DISTINCT_SCORES},
c AS (
  SELECT model_version, data_split,
         count(*) FILTER (WHERE probability > 0.5 AND actual = 1) AS tp,
         count(*) FILTER (WHERE probability > 0.5 AND actual <> 1) AS fp,
         count(*) FILTER (WHERE probability <= 0.5 AND actual = 1) AS fn,
         count(*) FILTER (WHERE probability <= 0.5 AND actual <> 1) AS tn
  FROM s GROUP BY model_version, data_split
),
r AS (
  SELECT *, tp + fp + fn + tn AS n,
         CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall
  FROM c
)
SELECT model_version, data_split, n, tp, fp, fn, tn,
       CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END AS accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""

# Exact AUC by counting every (positive, negative) pair, ties one half.
ROC_AUC_SQL = f"""
WITH {_DISTINCT_SCORES},
g AS (
  SELECT model_version, data_split, count(*) FILTER (WHERE actual = 1) AS positives,
         count(*) FILTER (WHERE actual <> 1) AS negatives
  FROM s GROUP BY model_version, data_split
),
p AS (
  SELECT a.model_version, a.data_split,
         sum(CASE WHEN a.probability > b.probability THEN 1.0
                  WHEN a.probability = b.probability THEN 0.5 ELSE 0.0 END) AS wins
  FROM s a JOIN s b ON a.model_version = b.model_version AND a.data_split = b.data_split
  WHERE a.actual = 1 AND b.actual <> 1
  GROUP BY a.model_version, a.data_split
)
SELECT g.model_version, g.data_split, g.positives, g.negatives,
       CASE WHEN g.positives > 0 AND g.negatives > 0 THEN p.wins / (g.positives * g.negatives) END AS auc
FROM g LEFT JOIN p USING (model_version, data_split)
"""

_SWEEP = f"""
WITH {_DISTINCT_SCORES},
t AS (SELECT DISTINCT model_version, data_split, probability AS threshold FROM s),
g AS (
  SELECT model_version, data_split, count(*) FILTER (WHERE actual = 1) AS P,
         count(*) FILTER (WHERE actual <> 1) AS N
  FROM s GROUP BY model_version, data_split
),
k AS (
  SELECT t.model_version, t.data_split, t.threshold,
         count(*) FILTER (WHERE s.actual = 1) AS tp, count(*) FILTER (WHERE s.actual <> 1) AS fp
  FROM t JOIN s ON s.model_version = t.model_version AND s.data_split = t.data_split
                AND s.probability >= t.threshold
  GROUP BY t.model_version, t.data_split, t.threshold
),
w AS (
  SELECT k.*, g.P, g.N,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN g.P > 0 THEN tp / g.P END AS recall,
         CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (tp + fp + g.P) END AS f1
  FROM k JOIN g USING (model_version, data_split)
)"""

# Precision, recall and F1 at every distinct logged probability.
THRESHOLD_SWEEP_SQL = _SWEEP + """
SELECT model_version, data_split, threshold, tp, fp, precision, recall, f1 FROM w
"""

# The F1-best threshold per group, lowest threshold on ties.
BEST_THRESHOLD_SQL = _SWEEP + """
SELECT model_version, data_split, threshold, tp, fp, precision, recall, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY model_version, data_split
                               ORDER BY f1 DESC, threshold ASC) AS rn FROM w)
WHERE rn = 1
"""

# ROC points at every distinct probability plus the origin.
ROC_CURVE_SQL = _SWEEP + """
SELECT model_version, data_split, threshold,
       CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr FROM w
UNION ALL
SELECT DISTINCT model_version, data_split, NULL::DOUBLE, 0.0, 0.0 FROM s
"""

# Precision-recall points at every distinct probability plus the end point.
PR_CURVE_SQL = _SWEEP + """
SELECT model_version, data_split, threshold, precision, recall FROM w
UNION ALL
SELECT DISTINCT model_version, data_split, NULL::DOUBLE, 1.0, 0.0 FROM s
"""

# Step-sum average precision per group.
AVERAGE_PRECISION_SQL = _SWEEP + """,
o AS (
  SELECT *, coalesce(lag(recall) OVER (PARTITION BY model_version, data_split ORDER BY threshold DESC), 0) AS prev
  FROM w
)
SELECT model_version, data_split,
       CASE WHEN any_value(P) > 0 THEN sum((recall - prev) * precision) END AS ap
FROM o GROUP BY model_version, data_split
"""

_FOLDS = f"""
WITH {_DISTINCT_SCORES},
f AS (SELECT * FROM s WHERE data_split = 'train' AND cv_fold IS NOT NULL),
c AS (
  SELECT model_version, cv_fold, count(*) AS n,
         count(*) FILTER (WHERE probability > 0.5 AND actual = 1) AS tp,
         count(*) FILTER (WHERE probability > 0.5 AND actual <> 1) AS fp,
         count(*) FILTER (WHERE probability <= 0.5 AND actual = 1) AS fn,
         count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual <> 1) AS neg
  FROM f GROUP BY model_version, cv_fold
),
p AS (
  SELECT a.model_version, a.cv_fold,
         sum(CASE WHEN a.probability > b.probability THEN 1.0
                  WHEN a.probability = b.probability THEN 0.5 ELSE 0.0 END) AS wins
  FROM f a JOIN f b ON a.model_version = b.model_version AND a.cv_fold = b.cv_fold
  WHERE a.actual = 1 AND b.actual <> 1 GROUP BY a.model_version, a.cv_fold
),
m AS (
  SELECT c.model_version, c.cv_fold, c.n,
         CASE WHEN pos > 0 AND neg > 0 THEN p.wins / (pos * neg) END AS auc,
         CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall
  FROM c LEFT JOIN p USING (model_version, cv_fold)
),
fm AS (
  SELECT model_version, cv_fold, n, auc, precision, recall,
         CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM m
)"""

# Per model version and held-out fold: rows, AUC and metrics at 0.5.
CV_FOLD_METRICS_SQL = _FOLDS + """
SELECT model_version, cv_fold, n, auc, precision, recall, f1 FROM fm
"""

# Mean and population deviation over folds of each metric.
CV_SUMMARY_SQL = _FOLDS + """,
l AS (
  SELECT model_version, 'auc' AS metric, auc AS v FROM fm UNION ALL
  SELECT model_version, 'f1', f1 FROM fm UNION ALL
  SELECT model_version, 'precision', precision FROM fm UNION ALL
  SELECT model_version, 'recall', recall FROM fm
)
SELECT model_version, metric, count(v) AS folds, avg(v) AS mean, stddev_pop(v) AS std
FROM l GROUP BY model_version, metric
"""

_TRIALS = _FOLDS + """,
tr AS (
  SELECT model_version,
         max(CASE WHEN cv_fold = 0 THEN auc END) AS split0_test_score,
         max(CASE WHEN cv_fold = 1 THEN auc END) AS split1_test_score,
         max(CASE WHEN cv_fold = 2 THEN auc END) AS split2_test_score,
         max(CASE WHEN cv_fold = 3 THEN auc END) AS split3_test_score,
         max(CASE WHEN cv_fold = 4 THEN auc END) AS split4_test_score,
         avg(auc) AS mean_test_score, stddev_pop(auc) AS std_test_score
  FROM fm GROUP BY model_version
),
rk AS (
  SELECT *, CAST(rank() OVER (ORDER BY mean_test_score DESC NULLS LAST) AS INTEGER) AS rank_test_score
  FROM tr
)"""

# Per trial (model version): fold AUCs, mean, population deviation and rank.
TRIAL_SUMMARY_SQL = _TRIALS + """
SELECT * FROM rk
"""

# The ten trials with the largest mean test score.
TOP_TRIALS_SQL = _TRIALS + """
SELECT CAST(row_number() OVER (ORDER BY mean_test_score DESC NULLS LAST, model_version) AS INTEGER) AS position,
       model_version, mean_test_score, std_test_score, rank_test_score
FROM rk ORDER BY mean_test_score DESC NULLS LAST, model_version LIMIT 10
"""

# Accuracy, precision, recall, F1 at 0.5 and exact AUC per model version and split.
TRAIN_TEST_REPORT_SQL = f"""
WITH m AS ({CLASSIFICATION_METRICS_SQL}), a AS ({ROC_AUC_SQL})
SELECT m.model_version, m.data_split, m.accuracy, m.precision, m.recall, m.f1, a.auc
FROM m JOIN a USING (model_version, data_split)
WHERE m.data_split IN ('train', 'test')
"""
