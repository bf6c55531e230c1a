"""Stage checkpointing, so that a rerun skips stages that are already up to date."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from atrium.sources.files import CommitLog, describe_output

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage with metadata for each named input and the output paths it overwrites.

    ``work`` runs the stage and returns the metrics to persist. ``settings`` holds any other
    configuration that affects the result.
    """

    name: str
    inputs: Mapping[str, Any]
    outputs: Sequence[str]
    work: Callable[[], dict[str, Any]]
    settings: Mapping[str, Any] | None = None


@dataclass(frozen=True)
class StageResult:
    """Whether the stage was executed (``ran``) and the metrics of its latest run (``figures``)."""

    ran: bool
    figures: dict[str, Any]


def run_stage(spark: SparkSession, stage: Stage, checkpoint_dir: str) -> StageResult:
    """Run a stage unless its inputs, settings and outputs are unchanged since its last run.

    The checkpoint is committed after the stage completes, so an interrupted stage runs again.
    """
    commit_log = CommitLog(spark, f"{checkpoint_dir}/{stage.name}")

    def get_current_state() -> dict[str, Any]:
        return {
            "inputs": dict(stage.inputs),
            "settings": dict(stage.settings or {}),
            "outputs": {path: describe_output(spark, path) for path in stage.outputs},
        }

    last_commit = commit_log.last()
    if last_commit and last_commit["state"] == get_current_state():
        log.info(
            "Skipping %s: its inputs are unchanged and its outputs complete", stage.name
        )
        return StageResult(False, last_commit["figures"])
    metrics = stage.work()
    commit_log.append({"state": get_current_state(), "figures": metrics})
    return StageResult(True, metrics)
