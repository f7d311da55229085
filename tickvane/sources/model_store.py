"""Saving and loading trained models together with their scaling statistics or vocabulary.

Each run is stored under its own run id, so runs on the same day never share a path.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession


def new_run_id() -> int:
    """A unique positive 63-bit run id."""
    return uuid.uuid4().int >> 65


def save_model(model: PipelineModel, stats: DataFrame | None, root: str, run_id: int) -> str:
    """Save a model (and its per-symbol scaling statistics, if any) under ``root/run_id``; returns the path."""
    path = f"{root.rstrip('/')}/{run_id}"
    model.write().overwrite().save(f"{path}/model")
    if stats is not None:
        stats.write.mode("overwrite").parquet(f"{path}/scaling")
    return path


def load_model(spark: SparkSession, path: str, with_stats: bool = True) -> tuple[PipelineModel, DataFrame | None]:
    """Load a saved model and its scaling statistics."""
    model = PipelineModel.load(f"{path}/model")
    stats = spark.read.parquet(f"{path}/scaling") if with_stats else None
    return model, stats
