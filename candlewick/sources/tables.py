"""Parquet tables that support appends or upserts by key."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructField, StructType

from candlewick import storage
from candlewick.operators.reshape import union_all
from candlewick.sources.outputs import VersionedOutput, Version

# Copied files may keep old modification times, so raise the age limit to avoid skipping them.
ANY_FILE_AGE = {"maxFileAge": "365000d"}

ROWS, _CHANGES = "rows", "changes"


def small_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid launching Python tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return small_table(spark, [], schema)


class AppendTable:
    """An append-only table that can also be read as a stream."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        if not storage.exists(self.spark, self.location):
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.location, recursiveFileLookup=True
        )

    def subscribe(self, max_files: int | None = None) -> DataFrame:
        """Stream the table from the beginning. The stream can start before any rows exist.

        By default, a micro-batch reads every newly appended batch in full, so a consumer that
        sorts within each micro-batch processes all rows in order.
        """
        source_path = self.location
        if storage.is_file(self.spark, source_path):
            # The file source requires a folder or a glob, so match a single file with a glob.
            source_path = f"{source_path[:-1]}[{source_path[-1]}]"
        elif not storage.exists(self.spark, source_path):
            storage.make_folder(self.spark, source_path)
        reader = self.spark.readStream.schema(self.schema).options(**ANY_FILE_AGE)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(source_path, recursiveFileLookup=True)

    def has(self, batch_name: str) -> bool:
        """Return whether a batch with this name has been appended."""
        return storage.exists(self.spark, self._folder_of(batch_name))

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Append a batch atomically and idempotently, skipping it if its name already exists.

        Rows are staged in a hidden folder that is then renamed. Like streaming checkpoints, this
        requires a file system with atomic renames.
        """
        df = df.select(*self.schema.names)
        if self.has(batch_name):
            # A replayed micro-batch must still run so that stateful operators commit their state.
            df.write.format("noop").mode("append").save()
            return
        with storage.OwnFolder(self.spark, self.location, "_pending") as staging_folder:
            df.write.mode("append").parquet(staging_folder.path)
            storage.rename(self.spark, staging_folder.path, self._folder_of(batch_name))

    def _folder_of(self, batch_name: str) -> str:
        """Return the folder for a batch, rejecting names that are empty, nested or hidden."""
        if not batch_name or batch_name.startswith(("_", ".")) or "/" in batch_name:
            raise ValueError(
                f"delivery {batch_name!r} must be one name, not starting with _ or ."
            )
        return f"{self.location}/{batch_name}"


class LiveTable:
    """A versioned table that each batch either overwrites or upserts into by `key`.

    Version `n` is the table state before batch `n`. A batch replayed after a failure starts from
    the same version as its first attempt, which prevents double counting. Without a batch ID, a
    write is applied on top of the latest version.

    Each version is a full snapshot or a delta. Deltas are merged into the latest snapshot on read.
    """

    _MAX_CHANGES = 16
    _SPARE_VERSIONS = 5

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self._output = VersionedOutput(
            spark, location, self._SPARE_VERSIONS + self._MAX_CHANGES * bool(key)
        )

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "LiveTable":
        """Open an existing table for reading, using the schema of its latest snapshot."""
        snapshots = cls(spark, location, StructType())._chain(None)[:1]
        if not snapshots:
            raise FileNotFoundError(f"there is no live table at {location}")
        return cls(spark, location, snapshots[0].read(ROWS).schema)

    def is_started(self) -> bool:
        """Return whether the table has been seeded or written to."""
        return bool(self._output.versions())

    def has(self, batch_id: int) -> bool:
        """Return whether this batch has been committed."""
        return any(version.number > batch_id for version in self._output.versions())

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot that the first batch starts from."""
        self.save(-1, df)

    def read(self) -> DataFrame:
        """Read the current table state."""
        return self._rows_of(self._chain(None))

    def last_written(self) -> DataFrame:
        """Read the rows passed to the latest `save` or `update` without scanning other rows."""
        version = self._output.current()
        if not storage.exists(self.spark, version.path(_CHANGES)):
            return version.read(ROWS, self.schema)
        changes_schema = StructType(
            [*self.schema, StructField("_is_row", BooleanType())]
        )
        return version.read(_CHANGES, changes_schema).where("_is_row").drop("_is_row")

    def before(self, batch_id: int, matching: DataFrame | None = None) -> DataFrame:
        """Read the table state before `batch_id`, optionally filtered to the keys in `matching`."""
        df = self._rows_of(self._chain(batch_id))
        if matching is None:
            return df
        keys = matching.select(self.key).distinct()
        return df.join(keys, self.key, "left_semi").to(self.schema)

    def save(self, batch_id: int | None, df: DataFrame) -> DataFrame:
        """Write a full snapshot of the table state after this batch and read it back."""
        with self._output.replace(
            None if batch_id is None else batch_id + 1
        ) as version:
            return version.write(ROWS, df.to(self.schema))

    def update(
        self, batch_id: int | None, df: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Upsert `df`, replacing all stored rows for its keys without rewriting existing files.

        If a key can have multiple new rows or none, `keys` must list the keys to replace.
        """
        chain = self._chain(batch_id)
        if not chain:
            self.save(batch_id, df)
            return
        changes = df.to(self.schema).withColumn("_is_row", lit(True))
        replaced_key = struct(*self.key).alias("_replaces")
        if keys is None:
            changes = changes.select("*", replaced_key)
        else:
            changes = union_all([changes, keys.select(replaced_key).distinct()])
        with self._output.replace(chain[-1].number + 1) as version:
            version.write(_CHANGES, changes)
            if len(chain) > self._MAX_CHANGES:
                version.write(ROWS, self._rows_of([*chain, version]))

    def _chain(self, batch_id: int | None) -> list[Version]:
        """Return the latest snapshot before a batch, followed by the deltas up to that batch."""
        versions = {version.number: version for version in self._output.versions()}
        latest_number = max(versions, default=0)
        target_number = latest_number if batch_id is None else batch_id
        if latest_number > target_number + 1 or (
            target_number > 0 and target_number not in versions
        ):
            raise RuntimeError(
                f"{self._output.location} does not belong to this checkpoint"
            )
        chain: list[Version] = []
        while version := versions.get(target_number - len(chain)):
            chain.insert(0, version)
            if storage.exists(self.spark, version.path(ROWS)):
                return chain
        if chain:
            raise RuntimeError(
                f"{self._output.location} has lost version {target_number - len(chain)}"
            )
        return chain

    def _rows_of(self, chain: list[Version]) -> DataFrame:
        if not chain:
            return empty_table(self.spark, self.schema)
        snapshot = chain[0].read(ROWS, self.schema)
        if len(chain) == 1:
            return snapshot
        changes_schema = chain[1].read(_CHANGES).schema
        changes = union_all(
            version.read(_CHANGES, changes_schema).withColumn(
                "_age", lit(-version.number)
            )
            for version in chain[1:]
        )
        replaced_keys = changes.dropna(subset="_replaces").selectExpr(
            "_replaces", "_age AS _newer"
        )
        df = union_all([snapshot.withColumn("_age", lit(0)), changes.where("_is_row")])
        keys_match = struct(*changes_schema["_replaces"].dataType.names) == col(
            "_replaces"
        )
        is_superseded = keys_match & (col("_age") > col("_newer"))
        return (
            df.drop("_replaces")
            .join(replaced_keys, is_superseded, "left_anti")
            .to(self.schema)
        )
