"""Model registry that versions each task's logistic regression model and tracks the active version."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gatecast.operators.bounded import create_small_dataframe
from gatecast.sources.files import list_committed_folders, read_parquet, replace_parquet
from gatecast.sources.keyed_table import KeyedTable
from gatecast.sources.tables import SCHEMAS

_RECORD_SCHEMA = "task string, version int"


@dataclass(frozen=True)
class ModelRegistry:
    """Stores weights under ``<folder>/<task>/versions`` and the active version in ``<folder>/<task>/in_service``.

    Versions are immutable and can be promoted only once fully written. The active version is switched by
    appending a commit, so a failure at any point leaves one complete model active.
    """

    spark: SparkSession
    folder: str
    task: str

    def versions(self) -> list[int]:
        return [
            int(name)
            for name in list_committed_folders(
                self.spark, f"{self.folder}/{self.task}/versions"
            )
        ]

    def add(self, weights: DataFrame) -> int:
        """Register weights with the ``stored_weights`` schema as a new version, and return its number."""
        version = max(self.versions(), default=-1) + 1
        replace_parquet(
            weights.select("task", "feature", "category", "weight"),
            self._path_of(version),
        )
        return version

    def weights(self, version: int) -> DataFrame:
        return read_parquet(
            self.spark, SCHEMAS["stored_weights"], self._path_of(version)
        )

    def in_service(self) -> int | None:
        record = self._record().read().first()
        return record.version if record else None

    def put_in_service(self, version: int) -> None:
        """Make ``version`` the active version, either as a promotion or a rollback."""
        if version not in self.versions():
            raise ValueError(f"{self.task} has no version {version}")
        self._record().replace(
            create_small_dataframe(self.spark, [(self.task, version)], _RECORD_SCHEMA)
        )

    def _path_of(self, version: int) -> str:
        return f"{self.folder}/{self.task}/versions/{version:06d}"

    def _record(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/{self.task}/in_service",
            _RECORD_SCHEMA,
            ["task"],
        )
