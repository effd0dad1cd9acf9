"""A table stored as numbered versions, for jobs that merge into what they read.

Spark cannot overwrite a Parquet folder it is reading from, so a merge
writes the merged result as the next version. Every write goes to a new
folder ``v=<number>.<attempt>``, so nothing already written is ever
replaced or removed; a version counts once Spark's commit has written its
``_SUCCESS`` marker. Readers take the highest committed version; attempts of
one version hold the same rows (for example a streaming batch written again
after a restart), so any committed attempt serves.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.sources import fs


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _attempts(self) -> dict[int, list[str]]:
        found: dict[int, list[str]] = {}
        for name in fs.list_names(self.spark, self.path):
            number = name[2:].split(".")[0]
            if name.startswith("v=") and number.isdigit() and fs.exists(
                    self.spark, os.path.join(self.path, name, "_SUCCESS")):
                found.setdefault(int(number), []).append(name)
        return found

    def committed(self) -> list[int]:
        """Numbers of the committed versions, ascending."""
        return sorted(self._attempts())

    def latest_version(self, below: int | None = None) -> int | None:
        versions = [v for v in self.committed() if below is None or v < below]
        return versions[-1] if versions else None

    def version_path(self, version: int) -> str:
        """Folder of a committed attempt of ``version``."""
        return os.path.join(self.path, sorted(self._attempts()[version])[0])

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        return None if v is None else self.spark.read.parquet(self.version_path(v))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version`` (default: the next one); returns the version."""
        if version is None:
            latest = self.latest_version()
            version = 1 if latest is None else latest + 1
        folder = os.path.join(self.path, f"v={version:06d}.{uuid.uuid4().hex[:8]}")
        df.write.mode("errorifexists").parquet(folder)
        return version
