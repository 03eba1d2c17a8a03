"""Per-application row features and the card-history rollup.

The rollup computes all ten history features in one ``groupBy().agg()``:
Spark aggregates partially before the shuffle, so an applicant owning a large
share of the card rows (a bulk test account) is pre-aggregated in every map
task and never lands whole in one reducer.  The feature table is then one left
join of applications to the rollup on the applicant key.
"""

from __future__ import annotations

import math

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.columns import bucket, clean_double, log_positive, safe_ratio
from creditlens.schema import KEY, LABEL

# Bucket edges and labels of the row features (left-closed, right-open).
FAMILY_EDGES = [0, 1, 2, 3, 4, math.inf]
FAMILY_LABELS = ["0", "1", "2", "3", "4 or more"]
EMPLOYMENT_EDGES = [0, 5, 10, math.inf]
EMPLOYMENT_LABELS = ["0-5 years", "5-10 years", "10+ years"]
COUNT_EDGES = [0, 1, math.inf]
COUNT_LABELS = ["0", "1 or more"]
UNKNOWN = "Unknown"
DAYS_PER_YEAR = 365

COUNT_BUCKETED = [
    "obs_30_cnt_social_circle", "def_30_cnt_social_circle",
    "obs_60_cnt_social_circle", "def_60_cnt_social_circle",
    "amt_req_credit_bureau_year",
]

ROW_FEATURE_COLUMNS = [
    "occupation_type", "years_employed", "cnt_fam_members_bkt", "employment_bkt",
    *[f"{c}_bkt" for c in COUNT_BUCKETED], "amt_goods_price",
]

HISTORY_COLUMNS = [
    "utilization", "max_utilization", "mob", "max_install", "max_dpd_ind",
    "max_dpd_l6m_ind", "max_dpd_l1m_ind", "min_pay_ind", "min_pay_2p5_ind",
    "amt_prin_bal_pay_avg",
]

COPIED_INPUTS = ["amt_annuity", "amt_income_total", "amt_credit",
                 "ext_source_1", "ext_source_2", "ext_source_3"]

FEATURE_COLUMNS = [*COPIED_INPUTS, *ROW_FEATURE_COLUMNS, *HISTORY_COLUMNS]


def row_feature_columns(occupation_fill: str = UNKNOWN) -> dict[str, Column]:
    """The ten row features as named column expressions over an application row."""
    years = F.abs(F.col("days_employed")).cast("double") / DAYS_PER_YEAR
    out = {
        "occupation_type": F.coalesce(F.col("occupation_type"), F.lit(occupation_fill)),
        "years_employed": years,
        "cnt_fam_members_bkt": bucket("cnt_fam_members", FAMILY_EDGES, FAMILY_LABELS, UNKNOWN),
        "employment_bkt": bucket(years, EMPLOYMENT_EDGES, EMPLOYMENT_LABELS, UNKNOWN),
    }
    for c in COUNT_BUCKETED:
        out[f"{c}_bkt"] = bucket(c, COUNT_EDGES, COUNT_LABELS, UNKNOWN)
    out["amt_goods_price"] = log_positive("amt_goods_price")
    return out


def application_row_features(applications: DataFrame) -> DataFrame:
    """Key plus the ten row features, one row per application."""
    feats = row_feature_columns()
    return applications.select(F.col(KEY), *[feats[c].alias(c) for c in ROW_FEATURE_COLUMNS])


def card_month_ratios(cards: DataFrame, balance_fraction: float = 1.0) -> DataFrame:
    """Per card-month ratios and flags, one row per statement row.

    ``min_pay_2p5_flag`` compares the payment with ``balance_fraction`` times
    the balance; the default 1.0 compares with the whole balance.
    """
    return cards.select(
        "sk_id_prev", KEY, "months_balance", *_month_columns(balance_fraction).values()
    ).select("sk_id_prev", KEY, "months_balance", "utilization_ratio", "principal_ratio",
             "min_pay_flag", "min_pay_2p5_flag", "in_last_6m", "in_last_month")


def _month_columns(balance_fraction: float = 1.0) -> dict[str, Column]:
    balance = clean_double("amt_balance")
    limit = clean_double("amt_credit_limit_actual")
    principal = clean_double("amt_receivable_principal")
    minimum = clean_double("amt_inst_min_regularity")
    paid = clean_double("amt_payment_total_current")
    month = F.col("months_balance")
    return {
        "utilization_ratio": safe_ratio(balance, limit).alias("utilization_ratio"),
        "principal_ratio": safe_ratio(principal, balance).alias("principal_ratio"),
        "min_pay_flag": flag((minimum > 0) & (paid == minimum)).alias("min_pay_flag"),
        "min_pay_2p5_flag": flag((minimum > 0) & (paid <= balance * F.lit(float(balance_fraction))))
        .alias("min_pay_2p5_flag"),
        "in_last_6m": flag(month >= -6).alias("in_last_6m"),
        "in_last_month": flag(month == -1).alias("in_last_month"),
    }


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, else 0 (a NULL comparison counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _rollup_aggregates(balance_fraction: float = 1.0) -> dict[str, Column]:
    m = _month_columns(balance_fraction)
    balance = clean_double("amt_balance")
    limit = clean_double("amt_credit_limit_actual")
    past_due = F.when(F.col("sk_dpd") > 0, F.lit(1)).otherwise(F.lit(0))
    month = F.col("months_balance")
    return {
        "utilization": F.try_divide(F.coalesce(F.sum(balance), F.lit(0.0)), F.sum(limit)),
        "max_utilization": F.max(m["utilization_ratio"]),
        "mob": F.abs(F.min(month)).cast("int"),
        "max_install": F.abs(F.max(clean_double("cnt_instalment_mature_cum"))),
        "max_dpd_ind": F.max(past_due).cast("int"),
        "max_dpd_l6m_ind": F.coalesce(F.max(F.when(month >= -6, past_due)), F.lit(0)).cast("int"),
        "max_dpd_l1m_ind": F.coalesce(F.max(F.when(month == -1, past_due)), F.lit(0)).cast("int"),
        "min_pay_ind": F.max(m["min_pay_flag"]).cast("int"),
        "min_pay_2p5_ind": F.max(m["min_pay_2p5_flag"]).cast("int"),
        "amt_prin_bal_pay_avg": F.coalesce(F.avg(m["principal_ratio"]), F.lit(1.0)),
    }


def card_history_rollup(cards: DataFrame, columns: list[str] | None = None,
                        balance_fraction: float = 1.0) -> DataFrame:
    """One row per card owner with the history features, in one aggregate.

    Rows with a NULL owner are dropped; every other row counts, repeats included.
    ``columns`` selects a subset of ``HISTORY_COLUMNS`` (all by default).
    """
    aggs = _rollup_aggregates(balance_fraction)
    wanted = columns or HISTORY_COLUMNS
    return (cards.where(F.col(KEY).isNotNull())
            .groupBy(KEY)
            .agg(*[aggs[c].alias(c) for c in wanted]))


def card_history_rollup_by_month(cards: DataFrame, balance_fraction: float = 1.0) -> DataFrame:
    """The history features as they stood at each month, from an owner's first to -1.

    A row uses only statements up to its ``as_of_month``, so later months never
    change it.  Statements are first summed up by owner and month, which leaves at
    most a hundred or so rows for any owner.
    """
    m = _month_columns(balance_fraction)
    past_due = flag(F.col("sk_dpd") > 0)
    monthly = (cards.where(F.col(KEY).isNotNull() & (F.col("months_balance") <= -1))
               .groupBy(KEY, F.col("months_balance").cast("int").alias("as_of_month"))
               .agg(F.sum(clean_double("amt_balance")).alias("balance"),
                    F.sum(clean_double("amt_credit_limit_actual")).alias("limit"),
                    F.max(m["utilization_ratio"]).alias("peak"),
                    F.max(clean_double("cnt_instalment_mature_cum")).alias("instalments"),
                    F.max(past_due).alias("past_due"), F.max(m["min_pay_flag"]).alias("min_pay"),
                    F.max(m["min_pay_2p5_flag"]).alias("min_pay_2p5"),
                    F.sum(m["principal_ratio"]).alias("ratios"), F.count(m["principal_ratio"]).alias("n_ratios")))
    months = monthly.groupBy(KEY).agg(F.min("as_of_month").alias("first_month")).withColumn(
        "as_of_month", F.explode(F.sequence("first_month", F.lit(-1))))
    by_month = Window.partitionBy(KEY).orderBy("as_of_month")
    so_far = by_month.rangeBetween(Window.unboundedPreceding, 0)
    latest = lambda months: F.coalesce(F.max("past_due").over(by_month.rangeBetween(1 - months, 0)), F.lit(0))
    whole = lambda c: F.max(c).over(so_far).cast("int")
    return months.join(monthly, [KEY, "as_of_month"], "left").select(
        KEY, "as_of_month",
        F.try_divide(F.coalesce(F.sum("balance").over(so_far), F.lit(0.0)),
                     F.sum("limit").over(so_far)).alias("utilization"),
        F.max("peak").over(so_far).alias("max_utilization"),
        (F.col("as_of_month") + 1 - F.col("first_month")).cast("int").alias("mob"),
        F.abs(F.max("instalments").over(so_far)).alias("max_install"),
        whole("past_due").alias("max_dpd_ind"), latest(6).cast("int").alias("max_dpd_l6m_ind"),
        latest(1).cast("int").alias("max_dpd_l1m_ind"), whole("min_pay").alias("min_pay_ind"),
        whole("min_pay_2p5").alias("min_pay_2p5_ind"),
        F.coalesce(F.try_divide(F.sum("ratios").over(so_far), F.sum("n_ratios").over(so_far)), F.lit(1.0))
        .alias("amt_prin_bal_pay_avg"))


def utilization_features(cards: DataFrame) -> DataFrame:
    return card_history_rollup(cards, ["utilization", "max_utilization"])


def months_on_book(cards: DataFrame) -> DataFrame:
    return card_history_rollup(cards, ["mob", "max_install"])


def dpd_indicators(cards: DataFrame) -> DataFrame:
    return card_history_rollup(cards, ["max_dpd_ind", "max_dpd_l6m_ind", "max_dpd_l1m_ind"])


def payment_behaviour(cards: DataFrame, balance_fraction: float = 1.0) -> DataFrame:
    return card_history_rollup(cards, ["min_pay_ind", "min_pay_2p5_ind", "amt_prin_bal_pay_avg"],
                               balance_fraction)


def feature_table(applications: DataFrame, cards: DataFrame, labelled: bool = True,
                  balance_fraction: float = 1.0, carry: Sequence[str] = ()) -> DataFrame:
    """Every application with its row features and card-history rollup, and as they are
    the application columns named in ``carry``.

    Applications without card rows keep every history column NULL.  Card rows
    of owners in no application are dropped by the left join.  No broadcast
    hint: the rollup grows with the data, so Spark (and AQE at run time)
    chooses the join strategy from measured sizes.
    """
    feats = row_feature_columns()
    app_cols = [F.col(KEY)]
    if labelled:
        app_cols.append(F.col(LABEL))
    app_cols += [clean_double(c).alias(c) for c in COPIED_INPUTS]
    app_cols += [feats[c].alias(c) for c in ROW_FEATURE_COLUMNS]
    rows = applications.select(*app_cols, *carry)
    rollup = card_history_rollup(cards, balance_fraction=balance_fraction)
    joined = rows.join(rollup, on=KEY, how="left")
    ordered = [KEY, *([LABEL] if labelled else []), *FEATURE_COLUMNS, *carry]
    return joined.select(*ordered)


def inference_features(applications: DataFrame, cards: DataFrame) -> DataFrame:
    """Scoring features for every application to score (repeats kept, none dropped)."""
    return feature_table(applications, cards, labelled=False)


def default_rate_by_segment(features: DataFrame,
                            segments: tuple[str, ...] = ("name_education_type", "occupation_type",
                                                         "employment_bkt", "cnt_fam_members_bkt")) -> DataFrame:
    """Observed default rate per (segment, level).

    One pass: each row is expanded to one (segment, level) pair per segment
    and aggregated with partial aggregation, so a dominant level is combined
    map-side.
    """
    stack = F.explode(F.array(*[
        F.struct(F.lit(s).alias("segment"), F.col(s).cast("string").alias("level")) for s in segments
    ])).alias("seg")
    return (features.select(stack, F.col(LABEL))
            .groupBy(F.col("seg.segment").alias("segment"), F.col("seg.level").alias("level"))
            .agg(F.count(F.lit(1)).alias("applicants"),
                 F.count(F.when(F.col(LABEL) == 1, True)).alias("defaults"))
            .withColumn("default_rate", F.col("defaults") / F.col("applicants")))


# DuckDB statement of the default rate by segment over table application_train.
DEFAULT_RATE_BY_SEGMENT_SQL = """
WITH a AS (
  SELECT target, name_education_type,
         coalesce(occupation_type, 'Unknown') AS occupation_type,
         abs(days_employed) / 365.0 AS years,
         CASE WHEN isnan(cnt_fam_members) THEN NULL ELSE cnt_fam_members END AS fam
  FROM application_train
),
b AS (
  SELECT target, name_education_type, occupation_type,
         CASE WHEN years >= 0 AND years < 5 THEN '0-5 years' WHEN years >= 5 AND years < 10 THEN '5-10 years'
              WHEN years >= 10 AND years < 'Infinity'::DOUBLE THEN '10+ years' ELSE 'Unknown' END AS employment_bkt,
         CASE WHEN fam >= 0 AND fam < 1 THEN '0' WHEN fam >= 1 AND fam < 2 THEN '1'
              WHEN fam >= 2 AND fam < 3 THEN '2' WHEN fam >= 3 AND fam < 4 THEN '3'
              WHEN fam >= 4 AND fam < 'Infinity'::DOUBLE THEN '4 or more' ELSE 'Unknown' END AS cnt_fam_members_bkt
  FROM a
),
l AS (
  SELECT 'name_education_type' AS segment, name_education_type AS level, target FROM b UNION ALL
  SELECT 'occupation_type', occupation_type, target FROM b UNION ALL
  SELECT 'employment_bkt', employment_bkt, target FROM b UNION ALL
  SELECT 'cnt_fam_members_bkt', cnt_fam_members_bkt, target FROM b
)
SELECT segment, level, count(*) AS applicants, count(*) FILTER (WHERE target = 1) AS defaults,
       count(*) FILTER (WHERE target = 1) / count(*) AS default_rate
FROM l GROUP BY segment, level
"""

# DuckDB statement of the card-history rollup over table credit_card_balance.
CARD_HISTORY_ROLLUP_SQL = """
WITH c AS (
  SELECT sk_id_curr, months_balance, sk_dpd,
         CASE WHEN isnan(amt_balance) THEN NULL ELSE amt_balance END AS bal,
         CASE WHEN isnan(amt_credit_limit_actual) THEN NULL ELSE amt_credit_limit_actual END AS lim,
         CASE WHEN isnan(amt_receivable_principal) THEN NULL ELSE amt_receivable_principal END AS prin,
         CASE WHEN isnan(amt_inst_min_regularity) THEN NULL ELSE amt_inst_min_regularity END AS mn,
         CASE WHEN isnan(amt_payment_total_current) THEN NULL ELSE amt_payment_total_current END AS paid,
         CASE WHEN isnan(cnt_instalment_mature_cum) THEN NULL ELSE cnt_instalment_mature_cum END AS inst
  FROM credit_card_balance WHERE sk_id_curr IS NOT NULL
)
SELECT sk_id_curr,
       CASE WHEN sum(lim) = 0 OR sum(lim) IS NULL THEN NULL ELSE coalesce(sum(bal), 0) / sum(lim) END AS utilization,
       max(CASE WHEN lim <> 0 THEN bal / lim END) AS max_utilization,
       CAST(abs(min(months_balance)) AS INTEGER) AS mob,
       abs(max(inst)) AS max_install,
       CAST(max(CASE WHEN sk_dpd > 0 THEN 1 ELSE 0 END) AS INTEGER) AS max_dpd_ind,
       CAST(coalesce(max(CASE WHEN months_balance >= -6 THEN CASE WHEN sk_dpd > 0 THEN 1 ELSE 0 END END), 0) AS INTEGER) AS max_dpd_l6m_ind,
       CAST(coalesce(max(CASE WHEN months_balance = -1 THEN CASE WHEN sk_dpd > 0 THEN 1 ELSE 0 END END), 0) AS INTEGER) AS max_dpd_l1m_ind,
       CAST(max(CASE WHEN mn > 0 AND paid = mn THEN 1 ELSE 0 END) AS INTEGER) AS min_pay_ind,
       CAST(max(CASE WHEN mn > 0 AND paid <= bal THEN 1 ELSE 0 END) AS INTEGER) AS min_pay_2p5_ind,
       coalesce(avg(CASE WHEN bal <> 0 THEN prin / bal END), 1.0) AS amt_prin_bal_pay_avg
FROM c GROUP BY sk_id_curr
"""

def _row_features_sql(table: str, passthrough: str) -> str:
    return f"""
WITH a AS (
  SELECT *, abs(days_employed) / 365.0 AS years_employed_,
         CASE WHEN isnan(cnt_fam_members) THEN NULL ELSE cnt_fam_members END AS fam_,
         CASE WHEN isnan(obs_30_cnt_social_circle) THEN NULL ELSE obs_30_cnt_social_circle END AS o30_,
         CASE WHEN isnan(def_30_cnt_social_circle) THEN NULL ELSE def_30_cnt_social_circle END AS d30_,
         CASE WHEN isnan(obs_60_cnt_social_circle) THEN NULL ELSE obs_60_cnt_social_circle END AS o60_,
         CASE WHEN isnan(def_60_cnt_social_circle) THEN NULL ELSE def_60_cnt_social_circle END AS d60_,
         CASE WHEN isnan(amt_req_credit_bureau_year) THEN NULL ELSE amt_req_credit_bureau_year END AS bureau_,
         CASE WHEN isnan(amt_goods_price) THEN NULL ELSE amt_goods_price END AS price_
  FROM {table}
)
SELECT {passthrough}
       coalesce(occupation_type, 'Unknown') AS occupation_type,
       years_employed_ AS years_employed,
       CASE WHEN fam_ >= 0 AND fam_ < 1 THEN '0' WHEN fam_ >= 1 AND fam_ < 2 THEN '1'
            WHEN fam_ >= 2 AND fam_ < 3 THEN '2' WHEN fam_ >= 3 AND fam_ < 4 THEN '3'
            WHEN fam_ >= 4 AND fam_ < 'Infinity'::DOUBLE THEN '4 or more' ELSE 'Unknown' END AS cnt_fam_members_bkt,
       CASE WHEN years_employed_ >= 0 AND years_employed_ < 5 THEN '0-5 years'
            WHEN years_employed_ >= 5 AND years_employed_ < 10 THEN '5-10 years'
            WHEN years_employed_ >= 10 AND years_employed_ < 'Infinity'::DOUBLE THEN '10+ years'
            ELSE 'Unknown' END AS employment_bkt,
       CASE WHEN o30_ >= 0 AND o30_ < 1 THEN '0' WHEN o30_ >= 1 AND o30_ < 'Infinity'::DOUBLE THEN '1 or more' ELSE 'Unknown' END AS obs_30_cnt_social_circle_bkt,
       CASE WHEN d30_ >= 0 AND d30_ < 1 THEN '0' WHEN d30_ >= 1 AND d30_ < 'Infinity'::DOUBLE THEN '1 or more' ELSE 'Unknown' END AS def_30_cnt_social_circle_bkt,
       CASE WHEN o60_ >= 0 AND o60_ < 1 THEN '0' WHEN o60_ >= 1 AND o60_ < 'Infinity'::DOUBLE THEN '1 or more' ELSE 'Unknown' END AS obs_60_cnt_social_circle_bkt,
       CASE WHEN d60_ >= 0 AND d60_ < 1 THEN '0' WHEN d60_ >= 1 AND d60_ < 'Infinity'::DOUBLE THEN '1 or more' ELSE 'Unknown' END AS def_60_cnt_social_circle_bkt,
       CASE WHEN bureau_ >= 0 AND bureau_ < 1 THEN '0' WHEN bureau_ >= 1 AND bureau_ < 'Infinity'::DOUBLE THEN '1 or more' ELSE 'Unknown' END AS amt_req_credit_bureau_year_bkt,
       CASE WHEN price_ > 0 THEN ln(price_) END AS amt_goods_price
FROM a
"""


# DuckDB statement of the per-application row features over table application_train.
APPLICATION_ROW_FEATURES_SQL = _row_features_sql("application_train", "sk_id_curr,")


def _feature_table_sql(app_table: str, labelled: bool) -> str:
    passthrough = ("sk_id_curr, " + ("target, " if labelled else "") + " ".join(
        f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}," for c in COPIED_INPUTS))
    rows = _row_features_sql(app_table, passthrough)
    return f"""
WITH r AS ({rows}), h AS ({CARD_HISTORY_ROLLUP_SQL})
SELECT r.*, h.utilization, h.max_utilization, h.mob, h.max_install, h.max_dpd_ind,
       h.max_dpd_l6m_ind, h.max_dpd_l1m_ind, h.min_pay_ind, h.min_pay_2p5_ind,
       h.amt_prin_bal_pay_avg
FROM r LEFT JOIN h ON h.sk_id_curr = r.sk_id_curr
"""


# DuckDB statement of the training feature table (application_train, credit_card_balance).
FEATURE_TABLE_SQL = _feature_table_sql("application_train", labelled=True)

# DuckDB statement of the scoring features (application_test, credit_card_balance).
INFERENCE_FEATURES_SQL = _feature_table_sql("application_test", labelled=False)
