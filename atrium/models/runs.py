"""Experiment tracking for the models, tables and metrics of training runs."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from atrium.sources.files import CommitLog
from atrium.sources.tables import write_table
from atrium.sources.workspace import JobOutputs


class TrainingRun:
    """A single experiment run, stored in its own directory so runs never overwrite each other."""

    def __init__(self, spark: SparkSession, experiment_dir: str):
        self.spark = spark
        self.experiment_dir = experiment_dir
        self.run_id = (
            f"{datetime.now(timezone.utc):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        self.artifacts: dict[str, str] = {}

    def save_model(self, name: str, model: PipelineModel) -> str:
        """Save a fitted model with its preprocessing stages and return its path."""
        model.save(self._new_artifact(name))
        return self.artifacts[name]

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Save a result table and return a DataFrame that reads the saved data."""
        return write_table(df, self._new_artifact(name))

    def record(self, parameters: dict[str, Any], metrics: dict[str, Any]) -> None:
        """Complete the run by appending it to the experiment's history."""
        entry = {
            "parameters": parameters,
            "metrics": metrics,
            "artifacts": self.artifacts,
        }
        _journal(self.spark, self.experiment_dir).append(
            {"run_id": self.run_id, **entry}
        )

    def _new_artifact(self, name: str) -> str:
        self.artifacts[name] = f"{self.experiment_dir}/{self.run_id}/{name}"
        return self.artifacts[name]


def start_run(
    spark: SparkSession, data_dir: str, out_dir: str | None, job_name: str
) -> TrainingRun:
    """Start a run in the job's experiment directory, ``<out_dir>/models/<job_name>``."""
    return TrainingRun(
        spark, JobOutputs(spark, data_dir, out_dir).path("models", job_name)
    )


def load_run_history(spark: SparkSession, experiment_dir: str) -> list[dict[str, Any]]:
    """Return the parameters, metrics and artifact paths of each completed run, oldest first."""
    return _journal(spark, experiment_dir).entries()


def _journal(spark: SparkSession, experiment_dir: str) -> CommitLog:
    return CommitLog(spark, f"{experiment_dir}/history")
