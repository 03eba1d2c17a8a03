"""Feature jobs: typed loads, row features, card-history rollups and the
feature tables for training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import features as feat
from creditlens.plans import inputs
from creditlens.schema import LABEL


def load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applications with the declared schema; reports row and column counts."""
    return inputs.applications(spark, data_dir, labelled=True, report=None)


def load_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card history with the declared schema; reports row and column counts."""
    return inputs.cards(spark, data_dir, report=None)


def application_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.application_row_features(inputs.applications(spark, data_dir))


def card_month_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.card_month_ratios(inputs.cards(spark, data_dir))


def card_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.card_history_rollup(inputs.cards(spark, data_dir))


def card_history_rollup_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.card_history_rollup_by_month(inputs.cards(spark, data_dir))


def utilization_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.utilization_features(inputs.cards(spark, data_dir))


def months_on_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.months_on_book(inputs.cards(spark, data_dir))


def dpd_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.dpd_indicators(inputs.cards(spark, data_dir))


def payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.payment_behaviour(inputs.cards(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features: every labelled application with its card-history rollup."""
    return feat.feature_table(inputs.applications(spark, data_dir), inputs.cards(spark, data_dir))


def inference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring features for every application to score."""
    return feat.inference_features(inputs.applications(spark, data_dir, labelled=False),
                                   inputs.cards(spark, data_dir))


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by education, filled occupation, employment and family buckets.

    Every segment is a row feature of the application, so the card history is
    not read: the feature table has one row per application either way.
    """
    apps = inputs.applications(spark, data_dir)
    rows = feat.row_feature_columns()
    segments = apps.select(F.col(LABEL), "name_education_type",
                           *[rows[c].alias(c) for c in ("occupation_type", "employment_bkt",
                                                        "cnt_fam_members_bkt")])
    return feat.default_rate_by_segment(segments)
