"""Tables kept as numbered, committed versions, for merges and upserts.

A merge reads the current version, combines it with new input and writes
the next version in full, then marks it committed. Readers only see
committed versions, so a merge that dies half-way leaves the previous
version current, and repeating a merge with the same version number
rewrites that version from the same base, which makes replays harmless.

Each version holds named parts, for instance the merged totals and the
list of source files already merged, so both change together.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opsledger.streaming import fs

_COMMITTED = "_COMMITTED"
_VERSION = re.compile(r"^v=(\d+)$")


class VersionedStore:
    """Versions ``v=<n>`` under ``path``, each with the parts named in ``schemas``."""

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, StructType]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schemas = schemas

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        found = []
        for name in fs.list_names(self.spark, self.path):
            match = _VERSION.match(name)
            if match and fs.exists(self.spark, f"{self.path}/{name}/{_COMMITTED}"):
                found.append(int(match.group(1)))
        return sorted(found)

    def current_version(self, before: int | None = None) -> int | None:
        """The newest committed version, or the newest below ``before``."""
        candidates = [v for v in self.versions() if before is None or v < before]
        return candidates[-1] if candidates else None

    def read(self, part: str, version: int | None = None) -> DataFrame:
        """One part of ``version`` (the current one by default); empty before any."""
        if version is None:
            version = self.current_version()
        schema = self.schemas[part]
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/v={version}/{part}")

    def commit(self, version: int, parts: dict[str, DataFrame]) -> None:
        """Write every part of ``version`` in full, then mark it committed."""
        folder = f"{self.path}/v={version}"
        for name, df in parts.items():
            df.select(*self.schemas[name].fieldNames()).write.mode("overwrite").parquet(f"{folder}/{name}")
        fs.touch(self.spark, f"{folder}/{_COMMITTED}")
