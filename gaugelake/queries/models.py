"""Queries that train models on the stored readings and apply them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugelake.models import column_labels, day_shapes, forecast, partners
from gaugelake.series.points import extract_points
from gaugelake.sources.snapshot import Snapshot

TRAINING_END = datetime(2025, 1, 1)


def forecast_next_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on each item's earlier points and forecast every later one, as a plausibility check for new data."""
    return forecast.forecast_next_values(
        extract_points(Snapshot(spark, sf_dir).stored()), TRAINING_END
    )


def impute_from_other_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute each item's missing and unparseable values using a model trained on the items recorded with it."""
    return partners.impute(Snapshot(spark, sf_dir).stored(), TRAINING_END)


def multivariate_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Model how each logger's items normally covary and compute anomaly scores per timestamp."""
    return partners.score_moments(extract_points(Snapshot(spark, sf_dir).stored()))


def cluster_item_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster (item, day) series by signal shape."""
    return day_shapes.cluster_item_days(
        extract_points(Snapshot(spark, sf_dir).stored())
    )


def recover_unlabeled_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest matching stored items for unlabeled or mislabeled columns in the input folder's exports."""
    snapshot = Snapshot(spark, sf_dir)
    return column_labels.suggest_items(snapshot.inbox(), snapshot.stored())
