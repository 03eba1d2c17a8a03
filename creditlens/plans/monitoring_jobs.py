"""Jobs that tell when features or models need attention: feature screening before
training, population shift since training, and calibration of logged scores.

All of them place values into tenths by exact rank.  Rows are first reduced to one per
distinct value with its counts, so the cost follows the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.prefix import rank_groups
from creditlens.operators import features as feat
from creditlens.operators import metrics as M
from creditlens.operators import trees
from creditlens.plans import inputs
from creditlens.plans.evaluation_jobs import GROUP, logged_scores
from creditlens.plans.scoring_jobs import frozen_model
from creditlens.schema import KEY, LABEL, NUMERIC_INPUTS


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and observed default rates by tenth of the score, and the share of all
    defaults found in a tenth and those above it, per model version and data split."""
    counts = M.score_counts(logged_scores(spark, data_dir), GROUP).withColumn("n", F.col("pos") + F.col("neg"))
    tenths = (rank_groups(counts, GROUP, "score", "n").groupBy(*GROUP, F.col("rank_group").alias("tenth"))
              .agg(F.sum("n").alias("rows"), F.sum("pos").alias("defaults"),
                   (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("mean_probability")))
    # At most ten rows in each window.
    split = Window.partitionBy(*GROUP)
    riskier = F.sum("defaults").over(split.orderBy(F.col("tenth").desc()))
    return tenths.select(*GROUP, "tenth", "rows", "defaults", "mean_probability",
                         (F.col("defaults") / F.col("rows")).alias("default_rate"),
                         M.ratio(riskier, F.sum("defaults").over(split)).alias("captured_share"))


def _divergence(a: Column, b: Column) -> Column:
    """Sum over groups of (a - b) ln(a / b): 0 for equal shares."""
    return F.sum((a - b) * F.log(a / b))


def screen_features(table: DataFrame, label: str = LABEL, skip: tuple[str, ...] = (KEY,)) -> DataFrame:
    """``(feature, null_share, groups, information_value)`` for every column of ``table``
    but ``label`` and ``skip``.

    Numeric columns are grouped by tenths, text columns and those named ``*_ind`` by
    value, nulls on their own.  The information value is NULL when a label is absent.
    """
    def entry(f: T.StructField) -> Column:
        by_value = isinstance(f.dataType, (T.StringType, T.BooleanType)) or f.name.endswith("_ind")
        text, number = F.col(f.name).cast("string"), F.lit(None).cast("double")
        if not by_value:
            text, number = F.lit(None).cast("string"), F.nanvl(F.col(f.name).cast("double"), number)
        return F.struct(F.lit(f.name).alias("feature"), text.alias("text"), number.alias("number"))

    entries = F.explode(F.array(*[entry(f) for f in table.schema if f.name not in (label, *skip)]))
    counts = (table.select(F.col(label).alias("label"), entries.alias("e")).groupBy("e.feature", "e.text", "e.number")
              .agg(F.count(F.when(F.col("label") == 0, True)).alias("good"),
                   F.count(F.when(F.col("label") == 1, True)).alias("bad"), F.count("*").alias("n")))
    sizes = ["good", "bad", "n"]
    known = counts.where("number IS NOT NULL").withColumn("ranked", F.col("n"))
    tenths = rank_groups(known, ["feature"], "number", "ranked")
    groups = (tenths.select("feature", F.col("rank_group").cast("string").alias("group"), *sizes)
              .unionByName(counts.where("number IS NULL").select("feature", F.col("text").alias("group"), *sizes))
              .groupBy("feature", "group").agg(*[F.sum(c).alias(c) for c in sizes]))
    totals = groups.groupBy("feature").agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    repaid = F.try_divide(F.col("good") + 0.5, F.col("all_good"))
    defaulted = F.try_divide(F.col("bad") + 0.5, F.col("all_bad"))
    return (groups.join(totals, "feature").groupBy("feature")
            .agg((F.coalesce(F.sum(F.when(F.col("group").isNull(), F.col("n"))), F.lit(0)) / F.sum("n"))
                 .alias("null_share"),
                 F.count("*").cast("int").alias("groups"),
                 _divergence(repaid, defaulted).alias("information_value")))


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engineered feature: how much is missing, and how well it alone separates
    defaulted from repaid loans."""
    return screen_features(feat.feature_table(inputs.applications(spark, data_dir), inputs.cards(spark, data_dir)))


def compare_populations(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(feature, train_null_share, test_null_share, stability_index)`` for every column,
    all of them doubles, that both tables have.

    Values are grouped by the tenths of ``before``, nulls on their own.  The index is 0
    for equal tables and NULL where ``before`` has no value.
    """
    def entries(df: DataFrame, is_before: bool) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
                                    for c in before.columns])).alias("e")
        return df.select(pairs).select("e.*", F.lit(int(is_before)).alias("old"), F.lit(int(not is_before)).alias("new"))

    sizes = [F.sum("old").alias("old"), F.sum("new").alias("new")]
    counts = entries(before, True).unionByName(entries(after, False)).groupBy("feature", "value").agg(*sizes)
    known = counts.where("value IS NOT NULL").withColumn("ranked", F.col("old"))
    groups = (rank_groups(known, ["feature"], "value", "ranked")
              .select("feature", F.least("rank_group", F.lit(9)).alias("group"), "old", "new")
              .unionByName(counts.where("value IS NULL").select("feature", F.lit(-1).alias("group"), "old", "new"))
              .groupBy("feature", "group").agg(*sizes))
    totals = groups.groupBy("feature").agg(
        F.sum("old").alias("all_old"), F.sum("new").alias("all_new"),
        F.sum(F.when(F.col("group") >= 0, F.col("old"))).alias("known_old"))
    shares = [F.try_divide(F.col(c) + 0.5, F.col(f"all_{c}")) for c in ("old", "new")]

    def null_share(c: str) -> Column:
        return F.try_divide(F.coalesce(F.sum(F.when(F.col("group") == -1, F.col(c))), F.lit(0)), F.max(f"all_{c}"))

    return (groups.join(totals, "feature").groupBy("feature")
            .agg(null_share("old").alias("train_null_share"), null_share("new").alias("test_null_share"),
                 F.when(F.max("known_old") > 0, _divergence(*shares)).alias("stability_index")))


def population_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications to score against the labelled ones, per model input and for the frozen
    model's probability."""
    model = frozen_model(spark, data_dir)

    def values(apps: DataFrame) -> DataFrame:
        scored = trees.score(apps, model, keep=NUMERIC_INPUTS)
        return scored.select(*[x.alias(c) for c, x in trees.model_input_columns(NUMERIC_INPUTS).items()],
                             F.round("probability", 6).alias("probability"))

    # Rows sharing an applicant id are copies of one application.
    to_score = inputs.applications(spark, data_dir, labelled=False).dropDuplicates([KEY])
    return compare_populations(values(inputs.applications(spark, data_dir)), values(to_score))


# ---------------------------------------------------------------- DuckDB statements

# Predicted and observed default rates by tenth of the score.
SCORE_CALIBRATION_SQL = """
WITH p AS (SELECT DISTINCT ON (model_version, sk_id_curr) * FROM prediction_log
           WHERE probability IS NOT NULL AND NOT isnan(probability)),
r AS (SELECT *, (10 * (rank() OVER (PARTITION BY model_version, data_split ORDER BY probability) - 1))
                // count(*) OVER (PARTITION BY model_version, data_split) AS tenth FROM p),
t AS (SELECT model_version, data_split, tenth, count(*) AS n, count(*) FILTER (actual = 1) AS d,
             avg(probability) AS mean_probability FROM r GROUP BY ALL)
SELECT model_version, data_split, tenth::INT AS tenth, n AS rows, d AS defaults, mean_probability, d / n AS default_rate,
       (SELECT sum(u.d) FROM t u WHERE u.model_version = t.model_version AND u.data_split = t.data_split AND u.tenth >= t.tenth)
       / nullif((SELECT sum(u.d) FROM t u WHERE u.model_version = t.model_version AND u.data_split = t.data_split), 0)
       AS captured_share
FROM t
"""
