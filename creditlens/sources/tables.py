"""Read input tables with a declared schema.

Columns are matched by name without regard to case, cast to the declared
type, and float NaN becomes NULL.  A missing required column fails the job
before any Spark job runs, naming every absent column at once.  Parquet is the
default format; CSV (header row, ``NA``/``null``/``NaN``/empty as missing) is
also read.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.schema import (
    APPLICATION_COLUMNS,
    APPLICATION_FEATURE_INPUTS,
    CARD_COLUMNS,
    CARD_REQUIRED,
    KEY,
    LABEL,
)

log = logging.getLogger("creditlens")

CSV_NULL_TOKENS = ("NA", "null", "NaN", "")


class MissingColumnsError(ValueError):
    """Raised when a table lacks required columns."""

    def __init__(self, table: str, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__(f"{table}: missing required columns: {', '.join(self.missing)}")


def _raw(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return spark.read.csv(path, header=True, inferSchema=False)
    raise ValueError(f"unsupported format {fmt!r}")


def _typed(c, fmt: str, data_type: T.DataType):
    if fmt == "csv":
        text = F.trim(c)
        text = F.when(~text.isin(*CSV_NULL_TOKENS), text)
        if isinstance(data_type, T.StringType):
            # CSV strings keep their white space; only the null tokens go.
            return F.when(~c.isin(*CSV_NULL_TOKENS), c)
        if isinstance(data_type, (T.IntegerType, T.LongType)):
            return F.coalesce(text.try_cast(data_type), text.try_cast("double").try_cast(data_type))
        return text.try_cast(data_type)
    return c.cast(data_type)


def read_table(spark: SparkSession, path: str, columns: Sequence[tuple[str, T.DataType]],
               required: Sequence[str], name: str = "table", fmt: str = "parquet",
               report: Callable[[str], None] | None = None,
               keep_extra: bool = False) -> DataFrame:
    """Read ``path`` into the declared ``columns``; fail fast on missing ``required`` ones.

    Listed columns that are absent and not required come back as NULL.  The row
    and column counts are reported through ``report`` (default: the
    ``creditlens`` logger).
    """
    raw = _raw(spark, path, fmt)
    by_lower = {c.lower(): c for c in raw.columns}
    missing = [c for c in required if c.lower() not in by_lower]
    if missing:
        raise MissingColumnsError(name, missing)
    out = []
    for col_name, data_type in columns:
        source = by_lower.get(col_name.lower())
        if source is None:
            out.append(F.lit(None).cast(data_type).alias(col_name))
            continue
        c = _typed(F.col(f"`{source}`"), fmt, data_type)
        if isinstance(data_type, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(col_name))
    if keep_extra:
        listed = {c.lower() for c, _ in columns}
        out.extend(F.col(f"`{c}`") for c in raw.columns if c.lower() not in listed)
    df = raw.select(*out)
    if report is not False:
        rows = df.count()
        message = f"{name}: read {rows} rows, {len(df.columns)} columns from {path}"
        (report or log.info)(message)
    return df


def load_applications(spark: SparkSession, path: str, labelled: bool = True, fmt: str = "parquet",
                      report: Callable[[str], None] | None = None) -> DataFrame:
    """Loan applications, one row per application, typed and NaN-free.

    ``labelled=False`` reads applications to score: ``target`` is not required
    and not returned.
    """
    columns = APPLICATION_COLUMNS if labelled else [c for c in APPLICATION_COLUMNS if c[0] != LABEL]
    required = [KEY, *([LABEL] if labelled else []), *APPLICATION_FEATURE_INPUTS]
    name = "application_train" if labelled else "application_test"
    return read_table(spark, path, columns, required, name=name, fmt=fmt, report=report)


def load_card_history(spark: SparkSession, path: str, fmt: str = "parquet",
                      report: Callable[[str], None] | None = None) -> DataFrame:
    """Monthly card statements, every row kept (repeats and NULL owners included)."""
    return read_table(spark, path, CARD_COLUMNS, CARD_REQUIRED, name="credit_card_balance",
                      fmt=fmt, report=report)
