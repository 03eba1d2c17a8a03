"""Preprocessing jobs: statistics are fitted on labelled applications and
applied to the applications to score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.columns import clean_double, log_positive
from creditlens.operators import transforms as tf
from creditlens.plans import inputs
from creditlens.schema import KEY, NUMERIC_INPUTS

CATEGORY_FILL_COLUMNS = ["code_gender", "flag_own_car", "flag_own_realty", "name_education_type",
                         "occupation_type"]
FLAG_FILL_COLUMNS = ["flag_phone", "flag_email", "flag_work_phone"]
ONE_HOT_COLUMNS = ["name_education_type", "occupation_type", "flag_own_car"]
ORDINAL_COLUMNS = ["cnt_children", "cnt_fam_members"]


def model_inputs(apps: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Key, the seven numeric model inputs (goods price logged, NaN as NULL) and ``extra``."""
    cols = [F.col(KEY), *[F.col(c) for c in extra]]
    for c in NUMERIC_INPUTS:
        cols.append((log_positive(c) if c == "amt_goods_price" else clean_double(c)).alias(c))
    return apps.select(*cols)


def _train_test(spark: SparkSession, data_dir: str, extra: list[str] = ()):
    train = model_inputs(inputs.applications(spark, data_dir), extra)
    test = model_inputs(inputs.applications(spark, data_dir, labelled=False), extra)
    return train, test


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls of the applications to score filled with exact training medians."""
    train, test = _train_test(spark, data_dir)
    return tf.impute(test, tf.exact_medians(train, NUMERIC_INPUTS), keep=[KEY])


def approx_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``impute_median`` with one-pass approximate medians (rank error <= 0.01%)."""
    train, test = _train_test(spark, data_dir)
    return tf.impute(test, tf.approx_medians(train, NUMERIC_INPUTS), keep=[KEY])


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-imputed, then centred and scaled by training mean and population deviation."""
    train, test = _train_test(spark, data_dir)
    medians = tf.exact_medians(train, NUMERIC_INPUTS)
    scales = tf.scaling(train, medians)
    imputed = tf.impute(test, medians, keep=[KEY])
    return imputed.select(KEY, *[((F.col(c) - F.lit(scales[c][0])) / F.lit(scales[c][1])).alias(c)
                                 for c in NUMERIC_INPUTS])


def fill_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical columns filled with 'missing', integer flags as text or 'UNK'."""
    apps = inputs.applications(spark, data_dir, labelled=False)
    return apps.select(KEY, *[tf.filled_category(c).alias(c) for c in CATEGORY_FILL_COLUMNS],
                       *[tf.filled_flag(c).alias(c) for c in FLAG_FILL_COLUMNS])


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot blocks with levels learnt from training rows; unseen levels are all zeros."""
    test = inputs.applications(spark, data_dir, labelled=False)
    return tf.one_hot(test, inputs.applications(spark, data_dir), ONE_HOT_COLUMNS, keep=[KEY])


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position among training levels in numeric order, -1 for unseen values."""
    test = inputs.applications(spark, data_dir, labelled=False)
    return tf.ordinal(test, inputs.applications(spark, data_dir), ORDINAL_COLUMNS, keep=[KEY])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled numerics, one-hot blocks and ordinal codes as one array per application."""
    extra = [*ONE_HOT_COLUMNS, *ORDINAL_COLUMNS]
    train, test = _train_test(spark, data_dir, extra)
    assembler = tf.FeatureAssembler(numericCols=NUMERIC_INPUTS, categoricalCols=ONE_HOT_COLUMNS,
                                    ordinalCols=ORDINAL_COLUMNS)
    return assembler.fit(train).transform(test).select(KEY, "features")


# ---------------------------------------------------------------- DuckDB statements

_INPUTS_SQL = """
  SELECT sk_id_curr,
         CASE WHEN isnan(amt_annuity) THEN NULL ELSE amt_annuity END AS amt_annuity,
         CASE WHEN isnan(amt_income_total) THEN NULL ELSE amt_income_total END AS amt_income_total,
         CASE WHEN isnan(amt_credit) THEN NULL ELSE amt_credit END AS amt_credit,
         CASE WHEN isnan(amt_goods_price) THEN NULL WHEN amt_goods_price > 0 THEN ln(amt_goods_price) END AS amt_goods_price,
         CASE WHEN isnan(ext_source_1) THEN NULL ELSE ext_source_1 END AS ext_source_1,
         CASE WHEN isnan(ext_source_2) THEN NULL ELSE ext_source_2 END AS ext_source_2,
         CASE WHEN isnan(ext_source_3) THEN NULL ELSE ext_source_3 END AS ext_source_3
  FROM {table}"""

_MEDIANS_SQL = f"""
tr AS ({_INPUTS_SQL.format(table="application_train")}),
te AS ({_INPUTS_SQL.format(table="application_test")}),
md AS (
  SELECT median(amt_annuity) AS m1, median(amt_income_total) AS m2, median(amt_credit) AS m3,
         median(amt_goods_price) AS m4, median(ext_source_1) AS m5, median(ext_source_2) AS m6,
         median(ext_source_3) AS m7
  FROM tr
)"""

# Applications to score with nulls filled by exact training medians.
IMPUTE_MEDIAN_SQL = f"""
WITH {_MEDIANS_SQL}
SELECT te.sk_id_curr, coalesce(amt_annuity, m1) AS amt_annuity, coalesce(amt_income_total, m2) AS amt_income_total,
       coalesce(amt_credit, m3) AS amt_credit, coalesce(amt_goods_price, m4) AS amt_goods_price,
       coalesce(ext_source_1, m5) AS ext_source_1, coalesce(ext_source_2, m6) AS ext_source_2,
       coalesce(ext_source_3, m7) AS ext_source_3
FROM te CROSS JOIN md
"""

# Applications to score, imputed and standardized with training statistics.
STANDARDIZE_NUMERIC_SQL = f"""
WITH {_MEDIANS_SQL},
ti AS (
  SELECT coalesce(amt_annuity, m1) AS x1, coalesce(amt_income_total, m2) AS x2, coalesce(amt_credit, m3) AS x3,
         coalesce(amt_goods_price, m4) AS x4, coalesce(ext_source_1, m5) AS x5,
         coalesce(ext_source_2, m6) AS x6, coalesce(ext_source_3, m7) AS x7
  FROM tr CROSS JOIN md
),
sc AS (
  SELECT avg(x1) a1, avg(x2) a2, avg(x3) a3, avg(x4) a4, avg(x5) a5, avg(x6) a6, avg(x7) a7,
         coalesce(nullif(stddev_pop(x1), 0), 1) s1, coalesce(nullif(stddev_pop(x2), 0), 1) s2,
         coalesce(nullif(stddev_pop(x3), 0), 1) s3, coalesce(nullif(stddev_pop(x4), 0), 1) s4,
         coalesce(nullif(stddev_pop(x5), 0), 1) s5, coalesce(nullif(stddev_pop(x6), 0), 1) s6,
         coalesce(nullif(stddev_pop(x7), 0), 1) s7
  FROM ti
)
SELECT te.sk_id_curr,
       (coalesce(amt_annuity, m1) - a1) / s1 AS amt_annuity, (coalesce(amt_income_total, m2) - a2) / s2 AS amt_income_total,
       (coalesce(amt_credit, m3) - a3) / s3 AS amt_credit, (coalesce(amt_goods_price, m4) - a4) / s4 AS amt_goods_price,
       (coalesce(ext_source_1, m5) - a5) / s5 AS ext_source_1, (coalesce(ext_source_2, m6) - a6) / s6 AS ext_source_2,
       (coalesce(ext_source_3, m7) - a7) / s7 AS ext_source_3
FROM te CROSS JOIN md CROSS JOIN sc
"""

# Categorical and flag placeholders of the applications to score.
FILL_CATEGORIES_SQL = """
SELECT sk_id_curr, coalesce(code_gender, 'missing') AS code_gender, coalesce(flag_own_car, 'missing') AS flag_own_car,
       coalesce(flag_own_realty, 'missing') AS flag_own_realty,
       coalesce(name_education_type, 'missing') AS name_education_type,
       coalesce(occupation_type, 'missing') AS occupation_type,
       coalesce(CAST(flag_phone AS VARCHAR), 'UNK') AS flag_phone, coalesce(CAST(flag_email AS VARCHAR), 'UNK') AS flag_email,
       coalesce(CAST(flag_work_phone AS VARCHAR), 'UNK') AS flag_work_phone
FROM application_test
"""

# One-hot blocks with levels from the training rows, in code-point order.
ONE_HOT_ENCODE_SQL = """
WITH lv AS (
  SELECT (SELECT list(DISTINCT coalesce(name_education_type, 'missing') ORDER BY coalesce(name_education_type, 'missing')) FROM application_train) AS l1,
         (SELECT list(DISTINCT coalesce(occupation_type, 'missing') ORDER BY coalesce(occupation_type, 'missing')) FROM application_train) AS l2,
         (SELECT list(DISTINCT coalesce(flag_own_car, 'missing') ORDER BY coalesce(flag_own_car, 'missing')) FROM application_train) AS l3
)
SELECT sk_id_curr,
       list_concat(
         list_transform(l1, lambda x: CASE WHEN x = coalesce(name_education_type, 'missing') THEN 1.0 ELSE 0.0 END),
         list_transform(l2, lambda x: CASE WHEN x = coalesce(occupation_type, 'missing') THEN 1.0 ELSE 0.0 END),
         list_transform(l3, lambda x: CASE WHEN x = coalesce(flag_own_car, 'missing') THEN 1.0 ELSE 0.0 END)) AS encoded
FROM application_test CROSS JOIN lv
"""

# Ordinal codes: position among the training levels in numeric order, -1 when unseen.
ORDINAL_ENCODE_SQL = """
WITH lv AS (
  SELECT (SELECT list(DISTINCT coalesce(cnt_children::DOUBLE, 0) ORDER BY coalesce(cnt_children::DOUBLE, 0)) FROM application_train) AS l1,
         (SELECT list(DISTINCT coalesce(CASE WHEN isnan(cnt_fam_members) THEN NULL ELSE cnt_fam_members END, 0)
                 ORDER BY coalesce(CASE WHEN isnan(cnt_fam_members) THEN NULL ELSE cnt_fam_members END, 0)) FROM application_train) AS l2
)
SELECT sk_id_curr,
       coalesce(list_position(l1, coalesce(cnt_children::DOUBLE, 0)) - 1, -1)::DOUBLE AS cnt_children_code,
       coalesce(list_position(l2, coalesce(CASE WHEN isnan(cnt_fam_members) THEN NULL ELSE cnt_fam_members END, 0)) - 1, -1)::DOUBLE AS cnt_fam_members_code
FROM application_test CROSS JOIN lv
"""
