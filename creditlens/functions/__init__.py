"""Column-level building blocks shared by the operators."""

from creditlens.functions.columns import (
    bucket,
    clean_double,
    log_positive,
    safe_ratio,
    uniform_hash,
)

__all__ = ["bucket", "clean_double", "log_positive", "safe_ratio", "uniform_hash"]
