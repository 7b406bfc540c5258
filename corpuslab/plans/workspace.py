"""Directory layout for experiment artifacts."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from corpuslab.functions.names import LOGS_SUFFIX, folder_name
from corpuslab.models.store import ModelFolder
from corpuslab.sources.scratch import scratch_path


@dataclass(frozen=True)
class Workspace:
    """A directory with ``results/NAME_results`` and ``logs/NAME_logs`` per model, and a shared ``report``."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> Self:
        """Return an empty workspace in the session's shared scratch directory."""
        return cls(spark, scratch_path(spark, name))

    def path(self, name: str) -> str:
        """Return the path to ``name`` under the workspace root."""
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def results(self) -> str:
        """Path to the saved models directory."""
        return self.path("results")

    @property
    def report(self) -> str:
        """Path to the evaluation report."""
        return self.path("report")

    def model(self, model_id: str) -> ModelFolder:
        """Return the ``ModelFolder`` for ``model_id``."""
        return ModelFolder.of(self.spark, self.results, model_id)

    def log(self, model_id: str, name: str) -> str:
        """Return the path to ``name`` in the model's log directory."""
        return self.path(f"logs/{folder_name(model_id, LOGS_SUFFIX)}/{name}")
