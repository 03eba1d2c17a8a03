"""Exact and approximate binary-classification metrics over (label, score) rows.

Every metric takes a DataFrame with group columns, a score and a 0/1 label,
so one job covers every model version, split, fold or trial at once.  ROC,
precision-recall, average precision, AUC and threshold tables share one
cumulative table: rows are first reduced to one row per (group, distinct
score) with positive and negative counts, then running counts from the
highest score down are computed with bucketed windows (see
``creditlens.functions.prefix``), so no group is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.prefix import running_totals


def ratio(num: Column, den: Column, zero_value=None) -> Column:
    """num / den as double; ``zero_value`` (NULL by default) when den is 0."""
    out = F.try_divide(num.cast("double"), den.cast("double"))
    return out if zero_value is None else F.coalesce(out, F.lit(float(zero_value)))


def score_counts(df: DataFrame, group_cols: Sequence[str], score_col: str = "probability",
                 label_col: str = "actual") -> DataFrame:
    """One row per (group, distinct score): ``pos`` and ``neg`` row counts."""
    positive = F.col(label_col) == 1
    return (df.where(F.col(score_col).isNotNull())
            .groupBy(*group_cols, F.col(score_col).alias("score"))
            .agg(F.count(F.when(positive, True)).alias("pos"),
                 F.count(F.when(~positive, True)).alias("neg")))


def cumulative(counts: DataFrame, group_cols: Sequence[str], buckets: int = 256) -> DataFrame:
    """Adds ``tp``/``fp`` (rows with score >= this score) and group totals ``P``/``N``."""
    out = running_totals(counts, group_cols, "score", ["pos", "neg"], descending=True,
                         buckets=buckets)
    return (out.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")
            .withColumnRenamed("total_pos", "P").withColumnRenamed("total_neg", "N"))


def threshold_table(cum: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Precision, recall and F1 at every distinct score used as a threshold."""
    tp, fp, P = F.col("tp"), F.col("fp"), F.col("P")
    return cum.select(
        *group_cols, F.col("score").alias("threshold"), tp.cast("long").alias("tp"),
        fp.cast("long").alias("fp"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, P).alias("recall"),
        F.when(tp == 0, F.lit(0.0)).otherwise(ratio(2 * tp, tp + fp + P)).alias("f1"))


def _f1_digits() -> list[Column]:
    """F1 = 2 tp / (tp + fp + P) as its whole part and four base-2^21 digits.

    Their order is that of the exact fractions for up to 2^42 rows in a group.
    """
    rest, whole = "(2 * tp)", "(tp + fp + P)"
    digits = []
    for _ in range(5):
        digits.append(F.expr(f"{rest} div {whole}"))
        rest = f"({rest} % {whole} * {1 << 21})"
    return digits


def best_threshold(cum: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """The ``threshold_table`` row with the largest F1 per group; the lowest threshold wins ties.

    F1 values are compared as exact fractions.
    """
    order = F.struct(*_f1_digits(), -F.col("score"))
    best = cum.groupBy(*group_cols).agg(F.max_by(F.struct("score", "tp", "fp", "P"), order).alias("b"))
    return threshold_table(best.select(*group_cols, "b.*"), group_cols)


def roc_auc(cum: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Exact AUC: share of (positive, negative) pairs ordered correctly, ties half."""
    above = F.col("tp") - F.col("pos")
    pairs = F.col("neg") * (above + F.col("pos") / 2.0)
    agg = cum.groupBy(*group_cols).agg(
        F.first("P").cast("long").alias("positives"), F.first("N").cast("long").alias("negatives"),
        F.sum(pairs).alias("_pairs"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_pairs") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*group_cols, "positives", "negatives", auc.alias("auc"))


def roc_curve(cum: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(fpr, tpr) at every distinct score, plus the origin with a NULL threshold."""
    points = cum.select(*group_cols, F.col("score").alias("threshold"),
                        ratio(F.col("fp"), F.col("N")).alias("fpr"),
                        ratio(F.col("tp"), F.col("P")).alias("tpr"))
    origin = (cum.select(*group_cols).distinct()
              .select(*group_cols, F.lit(None).cast("double").alias("threshold"),
                      F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")))
    return points.unionByName(origin)


def pr_curve(cum: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(precision, recall) at every distinct score, plus the end point (1, 0)."""
    tp = F.col("tp")
    points = cum.select(*group_cols, F.col("score").alias("threshold"),
                        ratio(tp, tp + F.col("fp")).alias("precision"),
                        ratio(tp, F.col("P")).alias("recall"))
    end = (cum.select(*group_cols).distinct()
           .select(*group_cols, F.lit(None).cast("double").alias("threshold"),
                   F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")))
    return points.unionByName(end)


def average_precision(cum: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Step-sum average precision: sum of recall increments times precision."""
    tp = F.col("tp")
    step = (F.col("pos") / F.col("P")) * (tp / (tp + F.col("fp")))
    return (cum.groupBy(*group_cols)
            .agg(F.when(F.first("P") > 0, F.sum(F.when(F.col("pos") > 0, step).otherwise(0.0)))
                 .alias("ap")))


def confusion(df: DataFrame, group_cols: Sequence[str], score_col: str = "probability",
              label_col: str = "actual", cutoff: float = 0.5, inclusive: bool = False) -> DataFrame:
    """tp, fp, fn, tn, n and accuracy, precision, recall, F1 at one cutoff (0 on 0/0)."""
    s, y = F.col(score_col), F.col(label_col) == 1
    predicted = s >= F.lit(cutoff) if inclusive else s > F.lit(cutoff)
    counts = (df.where(s.isNotNull()).groupBy(*group_cols).agg(
        F.count(F.when(predicted & y, True)).alias("tp"),
        F.count(F.when(predicted & ~y, True)).alias("fp"),
        F.count(F.when(~predicted & y, True)).alias("fn"),
        F.count(F.when(~predicted & ~y, True)).alias("tn")))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = ratio(tp, tp + fp, 0)
    recall = ratio(tp, tp + fn, 0)
    return counts.select(
        *group_cols, (tp + fp + fn + tn).alias("n"), "tp", "fp", "fn", "tn",
        ratio(tp + tn, tp + fp + fn + tn, 0).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        ratio(2 * precision * recall, precision + recall, 0).alias("f1"))


# ------------------------------------------------------------------ approximate

def binned_counts(df: DataFrame, group_cols: Sequence[str], score_col: str = "probability",
                  label_col: str = "actual", bins: int = 1 << 16) -> DataFrame:
    """Scores in [0, 1] reduced to ``bins`` equal-width bins with pos/neg counts.

    The state per group is bounded by ``bins`` whatever the row count.
    """
    s = F.col(score_col)
    b = F.least(F.greatest(F.floor(s * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    positive = F.col(label_col) == 1
    return (df.where(s.isNotNull()).groupBy(*group_cols, b.alias("score"))
            .agg(F.count(F.when(positive, True)).alias("pos"),
                 F.count(F.when(~positive, True)).alias("neg")))


def approx_roc_auc(df: DataFrame, group_cols: Sequence[str], score_col: str = "probability",
                   label_col: str = "actual", bins: int = 1 << 16) -> DataFrame:
    """AUC with scores in the same bin counted as ties; counts stay exact.

    Only pairs whose scores share a bin but differ are misjudged, each by
    one half, so the error shrinks with the bin width.
    """
    counts = binned_counts(df, group_cols, score_col, label_col, bins)
    return roc_auc(cumulative(counts, group_cols), group_cols)


def approx_threshold_sweep(df: DataFrame, group_cols: Sequence[str], score_col: str = "probability",
                           label_col: str = "actual", accuracy: int = 100000) -> DataFrame:
    """Precision, recall and F1 at the 1st..99th approximate score percentiles.

    Cut points come from one ``percentile_approx`` pass.  Each row is then
    assigned the number of cut points at or below its score (its level), and a
    bounded table of at most 100 levels per group carries the counts.  For
    percentile q the threshold is the cut value, or the next larger score when
    that puts the number of rows below the threshold closer to q% of the group
    (this matters when many rows share one score).  Counts at the chosen
    threshold are exact.
    """
    probs = [q / 100 for q in range(1, 100)]
    s, y = F.col(score_col), F.col(label_col) == 1
    g = list(group_cols)
    scored = df.where(s.isNotNull())
    cuts = scored.groupBy(*g).agg(F.percentile_approx(score_col, probs, accuracy).alias("_cuts"),
                                  F.count(F.when(y, True)).alias("P"), F.count(F.lit(1)).alias("m"))
    level = F.size(F.filter("_cuts", lambda c: c <= s))
    at_cut = F.when(F.col("level") > 0, F.element_at("_cuts", F.greatest(F.col("level"), F.lit(1))))
    levels = (scored.join(cuts.select(*g, "_cuts"), on=g).withColumn("level", level)
              .groupBy(*g, "level")
              .agg(F.count(F.lit(1)).alias("cnt"), F.count(F.when(y, True)).alias("pos"),
                   F.count(F.when(~y, True)).alias("neg"),
                   F.count(F.when(s == at_cut, True)).alias("eq_cnt"),
                   F.count(F.when((s == at_cut) & y, True)).alias("eq_pos"),
                   F.count(F.when((s == at_cut) & ~y, True)).alias("eq_neg"),
                   F.min(F.when(at_cut.isNull() | (s > at_cut), s)).alias("min_gt")))
    qs = cuts.select(*g, "P", "m", "_cuts", F.posexplode("_cuts").alias("i", "cut"))
    qs = qs.select(*g, "P", "m", "_cuts", (F.col("i") + 1).alias("q"), "cut",
                   F.array_position("_cuts", F.col("cut")).alias("first_q"),
                   F.size(F.filter("_cuts", lambda c: c <= F.col("cut"))).alias("last_q"))
    lv = F.col("level")
    per_q = (qs.join(levels, on=g, how="left").groupBy(*g, "q", "cut", "first_q", "last_q", "P", "m", "_cuts")
             .agg(F.coalesce(F.sum(F.when(lv < F.col("first_q"), F.col("cnt"))), F.lit(0)).alias("below"),
                  F.coalesce(F.sum(F.when(lv >= F.col("first_q"), F.col("pos"))), F.lit(0)).alias("tp_a"),
                  F.coalesce(F.sum(F.when(lv >= F.col("first_q"), F.col("neg"))), F.lit(0)).alias("fp_a"),
                  F.coalesce(F.max(F.when(lv == F.col("last_q"), F.col("eq_cnt"))), F.lit(0)).alias("eq_cnt"),
                  F.coalesce(F.max(F.when(lv == F.col("last_q"), F.col("eq_pos"))), F.lit(0)).alias("eq_pos"),
                  F.coalesce(F.max(F.when(lv == F.col("last_q"), F.col("eq_neg"))), F.lit(0)).alias("eq_neg"),
                  F.max(F.when(lv == F.col("last_q"), F.col("min_gt"))).alias("min_gt")))
    target = F.col("q") * F.col("m") / 100.0
    next_value = F.coalesce(F.col("min_gt"), F.element_at("_cuts", F.least(F.col("last_q") + 1, F.lit(99))))
    has_next = next_value > F.col("cut")
    use_next = has_next & (F.abs(F.col("below") + F.col("eq_cnt") - target) < F.abs(F.col("below") - target))
    chosen = per_q.select(
        *g, "q", "P",
        F.when(use_next, next_value).otherwise(F.col("cut")).alias("threshold"),
        F.when(use_next, F.col("tp_a") - F.col("eq_pos")).otherwise(F.col("tp_a")).alias("tp"),
        F.when(use_next, F.col("fp_a") - F.col("eq_neg")).otherwise(F.col("fp_a")).alias("fp"))
    tp, fp, P = F.col("tp"), F.col("fp"), F.col("P")
    return chosen.select(
        *g, F.col("q").cast("int").alias("q"), "threshold", tp.cast("long").alias("tp"),
        fp.cast("long").alias("fp"), ratio(tp, tp + fp).alias("precision"), ratio(tp, P).alias("recall"),
        F.when(tp == 0, F.lit(0.0)).otherwise(ratio(2 * tp, tp + fp + P)).alias("f1"))
