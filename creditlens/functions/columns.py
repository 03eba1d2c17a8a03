"""Scalar column expressions.  All of them are built-in Spark expressions, so
they run inside whole-stage code generation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: str | Column) -> Column:
    """A double with NaN turned into NULL (missing values are NULL everywhere)."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, NULL when either is NULL or the denominator is 0."""
    return F.try_divide(col(numerator), col(denominator))


def log_positive(c: str | Column) -> Column:
    """Natural log of a positive value; NULL for zero, negative, NaN or NULL."""
    c = clean_double(c)
    return F.when(c > 0, F.log(c))


def bucket(c: str | Column, edges: Sequence[float], labels: Sequence[str],
           unknown: str = "Unknown") -> Column:
    """Left-closed, right-open buckets ``[edges[i], edges[i+1])`` named by ``labels``.

    A value below the first edge, an infinite value, NaN or NULL gives ``unknown``.
    The last edge may be ``math.inf``.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    c = clean_double(col(c).cast("double"))
    expr = None
    for low, high, label in zip(edges[:-1], edges[1:], labels):
        cond = c >= F.lit(float(low))
        if math.isinf(high):
            cond = cond & (c < F.lit(float("inf")))
        else:
            cond = cond & (c < F.lit(float(high)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(unknown))


def uniform_hash(key: str | Column, seed: int) -> Column:
    """A seeded 63-bit non-negative hash of ``key``.

    It orders rows for seeded sampling, splits and folds: the order depends on
    the key and the seed only, never on partitioning or input order.  The top
    bits are uniform, so ``bucket_of_hash`` gives balanced buckets.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), col(key)), 1)


def bucket_of_hash(h: str | Column, bits: int) -> Column:
    """The top ``bits`` bits of a ``uniform_hash``: an order-preserving bucket."""
    return F.shiftright(col(h), 63 - int(bits)).cast("int")
