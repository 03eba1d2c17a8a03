"""Finds faulty monthly card statements before they distort features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.plans import inputs
from creditlens.schema import KEY
from creditlens.session import fresh_dir

CARD, MONTH = "sk_id_prev", "months_balance"
LATEST_MONTH = -1
PROBLEMS = ("no_owner", "unknown_owner", "several_owners", "repeated_row", "restated_month", "late_month", "nan_value")


def faulty_statements(cards: DataFrame, applicants: DataFrame) -> DataFrame:
    """The different faulty rows of ``cards``, with ``copies``, the number of rows equal to
    each, and ``problems``, an array of names.

    Null equals null, NaN equals NaN and -0.0 equals 0.0.  Every problem holds for all
    copies, except ``repeated_row``, which holds for all but one.  ``applicants`` has the
    known owners.  Rows without a card number are not compared with each other.
    """
    statements = cards.groupBy(*cards.columns).agg(F.count("*").alias("copies"))
    # Three tables of faulty keys, small unless the data are bad: Spark broadcasts them by their measured size.
    unknown = (cards.select(KEY).where(F.col(KEY).isNotNull()).distinct()
               .join(applicants.select(KEY), KEY, "left_anti").withColumn("unknown_owner", F.lit(True)))
    several = (cards.groupBy(CARD).agg((F.min(KEY) != F.max(KEY)).alias("several_owners")).where("several_owners"))
    # A hash tells rows of one card and month apart, so only that is shuffled again.  It leaves nulls out by itself.
    row_hash = F.xxhash64(*cards.columns, *[F.isnull(c) for c in cards.columns])
    restated = (cards.groupBy(CARD, MONTH).agg((F.min(row_hash) != F.max(row_hash)).alias("restated_month"))
                .where("restated_month"))
    nan = F.lit(False)
    for f in cards.schema:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            nan = nan | F.coalesce(F.isnan(f.name), F.lit(False))
    tests = {"no_owner": F.col(KEY).isNull(), "repeated_row": F.col("copies") > 1,
             "late_month": F.col(MONTH) > LATEST_MONTH, "nan_value": nan}
    found = F.array_compact(F.array(*[F.when(tests.get(p, F.col(p)), F.lit(p)) for p in PROBLEMS]))
    return (statements.join(unknown, KEY, "left").join(several, CARD, "left").join(restated, [CARD, MONTH], "left")
            .select(*cards.columns, "copies", found.alias("problems")).where(F.size("problems") > 0))


def count_problems(faulty: DataFrame) -> DataFrame:
    """``(problem, rows, cards, applicants)`` for every problem, found or not."""
    rows = F.when(F.col("problem") == "repeated_row", F.col("copies") - 1).otherwise(F.col("copies"))
    counts = (faulty.select(CARD, KEY, "copies", F.explode("problems").alias("problem")).groupBy("problem")
              .agg(F.sum(rows).alias("rows"), F.countDistinct(CARD).alias("cards"),
                   F.countDistinct(KEY).alias("applicants")))
    every = faulty.sparkSession.createDataFrame([(p,) for p in PROBLEMS], "problem string")
    return every.join(counts, "problem", "left").na.fill(0)


def card_history_audit(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Count the faulty card statements by problem, and write them to a table under
    ``output``, each with all its problems."""
    applicants = inputs.table(spark, data_dir, "application_train").select(KEY).unionByName(
        inputs.table(spark, data_dir, "application_test").select(KEY))
    path = output or f"{fresh_dir(spark, 'card_audit')}/faulty_statements"
    faulty_statements(inputs.table(spark, data_dir, "credit_card_balance"), applicants.distinct()).write.parquet(path)
    return count_problems(spark.read.parquet(path))


# Card statements with each problem: rows, cards and applicants.
CARD_HISTORY_AUDIT_SQL = """
WITH c AS (SELECT *, row_number() OVER () AS rid FROM credit_card_balance),
s AS (SELECT * EXCLUDE rid, count(*) AS copies FROM c GROUP BY ALL),
known AS (SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_test),
several AS (SELECT sk_id_prev FROM c GROUP BY ALL HAVING count(DISTINCT sk_id_curr) > 1),
restated AS (SELECT sk_id_prev, months_balance FROM s GROUP BY ALL HAVING count(*) > 1),
found AS (
  SELECT 'no_owner' AS problem, copies AS n, * FROM s WHERE sk_id_curr IS NULL
  UNION ALL SELECT 'unknown_owner', copies, * FROM s WHERE sk_id_curr NOT IN (FROM known)
  UNION ALL SELECT 'several_owners', copies, * FROM s WHERE sk_id_prev IN (FROM several)
  UNION ALL SELECT 'repeated_row', copies - 1, * FROM s WHERE copies > 1
  UNION ALL SELECT 'restated_month', copies, * FROM s WHERE (sk_id_prev, months_balance) IN (SELECT (sk_id_prev, months_balance) FROM restated)
  UNION ALL SELECT 'late_month', copies, * FROM s WHERE months_balance > -1
  UNION ALL SELECT 'nan_value', copies, * FROM s WHERE list_contains([isnan(x) FOR x IN [
    amt_balance, amt_credit_limit_actual, amt_drawings_atm_current, amt_drawings_current, amt_drawings_pos_current,
    amt_inst_min_regularity, amt_payment_current, amt_payment_total_current, amt_receivable_principal,
    amt_total_receivable, cnt_drawings_atm_current, cnt_instalment_mature_cum]], true))
SELECT problem, coalesce(sum(n), 0)::BIGINT AS rows, count(DISTINCT sk_id_prev) AS cards,
       count(DISTINCT sk_id_curr) AS applicants
FROM (SELECT unnest(['no_owner', 'unknown_owner', 'several_owners', 'repeated_row', 'restated_month', 'late_month',
                     'nan_value']) AS problem) LEFT JOIN found USING (problem)
GROUP BY problem
"""
