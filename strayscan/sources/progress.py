"""A log of completed steps that lets an iterative job resume after an interruption."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from strayscan.sources import files


class StepLog:
    """Stores job state as one small JSON file per completed step."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def record(self, step: int, state: dict[str, Any]) -> None:
        files.publish_text(
            self._spark, f"{self._folder}/step-{step:06d}.json", json.dumps(state)
        )

    def last(self) -> dict[str, Any] | None:
        """Return the state of the latest completed step, or None if the log is empty."""
        file_names = files.list_names(self._spark, self._folder, "step-*.json")
        if not file_names:
            return None
        return json.loads(
            files.read_text(self._spark, f"{self._folder}/{file_names[-1]}")
        )
