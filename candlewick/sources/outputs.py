"""Versioned job outputs that are replaced atomically.

A job writes a new numbered folder under its output location and commits it with a marker file
once all tables are written. Readers use the latest committed version, so they never see partial
results or a mix of tables from different runs. A failed run leaves the last committed version
current, and a mistyped location cannot overwrite existing data. Cleanup of superseded versions
is left to the storage retention policy.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlewick import storage
from candlewick.execution import map_concurrently

_READY_MARKER = "_READY"


@dataclass(frozen=True)
class Version:
    """The named tables and files written by a single run."""

    spark: SparkSession
    number: int
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table or file."""
        return f"{self.folder}/{name}"

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the named Parquet table."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back."""
        df.write.partitionBy(*partition_by).parquet(self.path(name))
        return self.read(name, df.schema).select(*df.columns)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write multiple tables concurrently and read them back, keyed by name."""
        saved_dfs = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, saved_dfs))


class VersionedOutput:
    """An output location that stores each result of a job as a new version.

    If `keep` is set, this instance retains only the latest `keep` versions it wrote, which limits
    storage use for long-running streams. It never deletes versions from other writers.
    """

    def __init__(self, spark: SparkSession, location: str, keep: int | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self._keep = keep
        self._written: list[storage.OwnFolder] = []

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        markers = storage.glob_paths(
            self.spark, f"{self.location}/v[0-9]*-*/{_READY_MARKER}"
        )
        matches = (
            re.fullmatch(rf"(.*/v(\d+)-\w+)/{_READY_MARKER}", marker)
            for marker in sorted(markers)
        )
        return [
            Version(self.spark, int(match[2]), match[1]) for match in matches if match
        ]

    def current(self) -> Version:
        """Return the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been saved at {self.location}")
        return versions[-1]

    @contextmanager
    def replace(self, version_number: int | None = None) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the `with` block succeeds."""
        if version_number is None:
            version_number = (
                max((version.number for version in self.versions()), default=0) + 1
            )
        with storage.OwnFolder(
            self.spark, self.location, f"v{version_number:09d}"
        ) as folder:
            yield Version(self.spark, version_number, folder.path)
        storage.touch(self.spark, f"{folder.path}/{_READY_MARKER}")
        self._written.append(folder)
        while self._keep and len(self._written) > self._keep:
            self._written.pop(0).remove()


def save_table(
    df: DataFrame, location: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a single table as a new output version and read it back."""
    with VersionedOutput(df.sparkSession, location).replace() as version:
        return version.write(name, df, partition_by)
