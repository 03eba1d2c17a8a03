"""Typed readers for the input tables."""

from creditlens.sources.tables import (
    MissingColumnsError,
    load_applications,
    load_card_history,
    read_table,
)

__all__ = ["MissingColumnsError", "load_applications", "load_card_history", "read_table"]
