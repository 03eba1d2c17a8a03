"""Locating and reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.sources.tables import load_applications, load_card_history


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def applications(spark: SparkSession, data_dir: str, labelled: bool = True,
                 report=False) -> DataFrame:
    name = "application_train" if labelled else "application_test"
    return load_applications(spark, table_path(data_dir, name), labelled=labelled, report=report)


def cards(spark: SparkSession, data_dir: str, report=False) -> DataFrame:
    return load_card_history(spark, table_path(data_dir, "credit_card_balance"), report=report)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
