"""Running totals over an ordered column, per group, without a global window.

A window ordered over a whole group runs in a single task.  Instead rows are
placed into order-preserving buckets (approximate quantiles of the order
column, per group), each bucket is totalled, the few bucket totals are
accumulated into offsets, and the running sum inside each bucket is a window
partitioned by (group, bucket) plus its offset.  Every window task then holds
about 1/buckets of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_ALL = "_all_rows"
CHUNK = 16  # cut points searched together
SPREAD = 32  # tasks that share a group's rows while cut points are attached


def _groups(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(GROUP_ALL, F.lit(0)), [GROUP_ALL]


def _cuts_below(cuts: str, value: Column) -> tuple[Column, Column]:
    """The chunks of ascending cut points that lie wholly below ``value``, and, given
    that number as ``_chunk``, all cut points below it.  Only one chunk is searched."""
    chunk = F.size(F.filter(cuts, lambda c: F.element_at(c, -1) < value))
    inside = F.coalesce(F.size(F.filter(F.get(cuts, F.col("_chunk")), lambda c: c < value)), F.lit(0))
    return chunk, F.col("_chunk") * F.lit(CHUNK) + inside


def quantile_buckets(df: DataFrame, group_cols: Sequence[str], order_col: str,
                     buckets: int = 256, accuracy: int = 10000) -> DataFrame:
    """Adds ``_bucket``: the number of per-group approximate quantile cut points
    below the row's ``order_col`` value (ascending with the value).

    The cut points are joined on the group and a spread of the order value, so
    that a group's rows never meet in one task.
    """
    probs = [i / buckets for i in range(1, buckets)]
    chunks = F.transform(F.sequence(F.lit(1), F.lit(buckets - 1), F.lit(CHUNK)),
                         lambda start: F.slice("_cuts", start, CHUNK))
    cuts = (df.groupBy(*group_cols)
            .agg(F.percentile_approx(order_col, probs, accuracy).alias("_cuts"))
            .select(*group_cols, chunks.alias("_cuts"),
                    F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_spread")))
    chunk, bucket = _cuts_below("_cuts", F.col(order_col))
    return (df.withColumn("_spread", F.pmod(F.hash(order_col), F.lit(SPREAD)))
            .join(cuts, on=[*group_cols, "_spread"], how="inner")
            .withColumn("_chunk", chunk).withColumn("_bucket", bucket)
            .drop("_cuts", "_spread", "_chunk"))


def running_totals(df: DataFrame, group_cols: Sequence[str], order_col: str,
                   value_cols: Sequence[str], descending: bool = True,
                   bucket_col: str | None = None, buckets: int = 256,
                   tiebreak_cols: Sequence[str] = ()) -> DataFrame:
    """Inclusive running sums ``cum_<v>`` of ``value_cols`` within each group,
    in ``order_col`` order (descending by default), plus group totals ``total_<v>``.

    Rows should be unique per (group, order value, tiebreak).  ``bucket_col``
    may name an existing order-preserving bucket (for example the top bits of a
    uniform hash); otherwise quantile buckets are computed.
    """
    df, groups = _groups(df, group_cols)
    if bucket_col is None:
        df = quantile_buckets(df, groups, order_col, buckets)
        bucket_col = "_bucket"
    sums = [F.sum(v).alias(f"_b_{v}") for v in value_cols]
    totals = df.groupBy(*groups, bucket_col).agg(*sums)
    bucket_order = F.col(bucket_col).desc() if descending else F.col(bucket_col).asc()
    before = Window.partitionBy(*groups).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = totals.select(
        *groups, bucket_col,
        *[F.coalesce(F.sum(f"_b_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
        *[F.sum(f"_b_{v}").over(whole).alias(f"total_{v}") for v in value_cols])
    order = [F.col(order_col).desc() if descending else F.col(order_col).asc()]
    order += [F.col(c).asc() for c in tiebreak_cols]
    inside = Window.partitionBy(*groups, bucket_col).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = (df.join(offsets, on=[*groups, bucket_col], how="inner")
           .select(*df.columns,
                   *[(F.sum(v).over(inside) + F.col(f"_off_{v}")).alias(f"cum_{v}") for v in value_cols],
                   *[F.col(f"total_{v}") for v in value_cols]))
    drop = [c for c in (GROUP_ALL, "_bucket") if c in out.columns]
    return out.drop(*drop)


def rank_groups(counts: DataFrame, group_cols: Sequence[str], order_col: str, count_col: str,
                groups: int = 10) -> DataFrame:
    """Adds ``rank_group``: floor(groups * b / n) for a group of n counted rows, b of them
    strictly below the row's value; NULL where n is 0.  Equal values stay together.

    ``counts`` has one row per group and distinct value, with the number of rows that hold it.
    """
    totals = running_totals(counts, group_cols, order_col, [count_col], descending=False)
    group = F.expr(f"{groups} * (cum_{count_col} - {count_col}) div nullif(total_{count_col}, 0)").cast("int")
    return (totals.withColumn("rank_group", group)
            .drop(f"cum_{count_col}", f"total_{count_col}"))
