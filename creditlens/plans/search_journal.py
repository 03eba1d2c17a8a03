"""A journal of finished fits, so that a stopped search continues where it was.

A journal belongs to one set of rows and folds: its folder is named by a checksum of
them, so changed data never meets earlier results.  Each finished fit adds one record,
found again by its algorithm, settings and held-out fold, and a folder with the scores
of all rows.  Records are written after the scores; what a stopped fit left behind has
none and is ignored.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.session import work_dir

RECORD = "fit string, settings string, held_out int, fit_seconds double, score_seconds double"
SCORES = "fit string, side string, actual int, probability double"


def checksum(rows: DataFrame) -> str:
    """Equal for equal rows in any order; other values, rows or columns change it."""
    row = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    # Nulls don't change a hash, so their places are hashed too.
    nulls = F.xxhash64(F.array(*[F.col(f"`{c}`").isNull() for c in rows.columns]), row)
    total = rows.agg(F.count(F.lit(1)), *[F.sum(h.cast("decimal(38,0)")) for h in (row, nulls)]).first()
    return hashlib.sha256(repr((rows.dtypes, *map(str, total))).encode()).hexdigest()[:24]


@dataclass
class Journal:
    """The journal at ``path``; an empty or missing folder is an empty journal."""

    spark: SparkSession
    path: str

    @classmethod
    def of(cls, folded: DataFrame, path: str | None = None) -> "Journal":
        """The journal of these rows with their folds, under ``path`` or the work folder."""
        spark = folded.sparkSession
        return cls(spark, f"{(path or work_dir(spark)).rstrip('/')}/search-{checksum(folded)}")

    @staticmethod
    def key(algorithm: str, settings: dict, fold: int) -> tuple[str, int]:
        return json.dumps([algorithm, settings], sort_keys=True), fold

    def finished(self) -> dict[tuple[str, int], dict]:
        """All records by key."""
        # An empty record makes the folder exist.
        self._write(self.spark.createDataFrame([], RECORD), f"records/{uuid.uuid4().hex}")
        records = self.spark.read.schema(RECORD).option("recursiveFileLookup", "true").parquet(f"{self.path}/records")
        return {(r["settings"], r["held_out"]): r.asDict() for r in records.collect()}

    def new_scores(self) -> tuple[str, str]:
        """A name for a fit and the folder that its scores go to."""
        fit = uuid.uuid4().hex
        return fit, f"{self.path}/scores/{fit}"

    def record(self, fit: str, key: tuple[str, int], fit_seconds: float, score_seconds: float) -> dict:
        row = (fit, *key, fit_seconds, score_seconds)
        table = self.spark.createDataFrame([row], RECORD)
        self._write(table.coalesce(1), f"records/{fit}")
        return dict(zip(table.columns, row))

    def scores(self, fits: list[str]) -> DataFrame:
        """``fit``, ``side``, ``actual`` and ``probability`` of all rows under these fits."""
        return self.spark.read.schema(SCORES).parquet(*[f"{self.path}/scores/{fit}" for fit in fits])

    def _write(self, table: DataFrame, name: str) -> None:
        table.write.parquet(f"{self.path}/{name}")
