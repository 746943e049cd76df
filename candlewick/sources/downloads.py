"""Readers for downloaded per-ticker price files, stored in a folder or packed into Parquet.

Both readers list their price files and return the contents as chunks (path, header and data
lines) for `parse_bars`. Packing avoids the overhead of listing and opening many small files.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from candlewick import storage
from candlewick.functions.csv_text import non_empty_lines
from candlewick.operators.csv_lines import reassemble_csv_lines
from candlewick.operators.price_text import (
    SUFFIX,
    is_price_file,
    largest_files,
    parse_bars,
)
from candlewick.operators.reshape import union_all
from candlewick.schemas import TEXT, make_schema
from candlewick.sources.tables import ANY_FILE_AGE, AppendTable, small_table

PACKED_FILE = make_schema(path=TEXT, content=TEXT)

# Files above this size are split across multiple tasks.
WHOLE_FILE_BYTES = 8 * 1024 * 1024
_LINES_PER_SLICE = 5_000

_COPY_PREFIX = "copy"


class PriceFileStream(NamedTuple):
    """A stream of price files and a function that converts each micro-batch to chunks."""

    stream: DataFrame
    pieces_of: Callable[[DataFrame], DataFrame]


def _files_to_chunks(files: DataFrame) -> DataFrame:
    """Convert each price file, given as a row of `path` and `content`, to a single chunk."""
    lines = col("lines")
    return (
        files.filter(is_price_file(col("path")))
        .select("path", non_empty_lines(col("content")).alias("lines"))
        .select(
            "path",
            get(lines, 0).alias("header"),
            F.slice(lines, 2, size(lines)).alias("lines"),
        )
    )


def _split_long_chunks(chunks: DataFrame) -> DataFrame:
    """Split long chunks into smaller ones, each identified by its `start` line offset."""
    offsets = sequence(lit(1), greatest(size("lines"), lit(1)), lit(_LINES_PER_SLICE))
    sliced_lines = F.slice("lines", col("start"), _LINES_PER_SLICE)
    return chunks.withColumn("start", explode(offsets)).withColumn(
        "lines", sliced_lines
    )


def _position() -> Column:
    return struct("block_start", monotonically_increasing_id().alias("in_block"))


def _reassemble_files(raw_lines: DataFrame) -> DataFrame:
    """Reassemble small files from their lines, which must be in file scan order."""
    sorted_lines = sort_array(collect_list(struct("position", "content")))["content"]
    indexed_lines = raw_lines.withColumn("position", _position())
    return indexed_lines.groupBy("path").agg(
        array_join(sorted_lines, "\n").alias("content")
    )


def _lines_to_chunks(raw_lines: DataFrame) -> DataFrame:
    """Build one chunk per data line. The lines in `content` must be in file scan order.

    Headers are joined per file block rather than per file to avoid skewed join keys.
    """
    lines = reassemble_csv_lines(raw_lines.withColumn("position", _position()))
    join_keys = ["path", "block_start"]
    headers = (
        lines.groupBy(*join_keys)
        .agg(F.min(struct("position", "line")).alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy("path")))
    )
    return (
        lines.join(headers, join_keys)
        .filter(col("position") != col("first.position"))
        .select("path", col("first.line").alias("header"), array("line").alias("lines"))
    )


class PriceFolder:
    """A folder with one `<ticker>.csv` per ticker. Subfolders and other files are ignored."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        split_above: int = WHOLE_FILE_BYTES,
        name_prefix: str = "",
    ):
        self.spark = spark
        self.location = location
        self._split_above = split_above
        self._name_prefix = name_prefix
        self._is_large = col("size_bytes") > split_above

    def files(self) -> DataFrame:
        """List the `path` and `size_bytes` of every price file without reading its content."""
        listings = union_all(folder._listing() for folder in self._with_copies())
        file_sizes = listings.groupBy("path").agg(
            F.max("size_bytes").alias("size_bytes")
        )
        return file_sizes.filter(is_price_file(col("path")))

    def pieces(self) -> DataFrame:
        """Read all price files as chunks. Only large files need a join to attach their header."""
        return union_all(folder._pieces() for folder in self._with_copies())

    def subscribe(self, max_files: int | None = None) -> PriceFileStream:
        """Stream files as they arrive, at most `max_files` per micro-batch regardless of size."""
        reader = self.spark.readStream.options(**ANY_FILE_AGE)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)

        def batch_to_chunks(lines: DataFrame) -> DataFrame:
            small_file_chunks = _files_to_chunks(
                _reassemble_files(lines.filter(~self._is_large))
            )
            return small_file_chunks.unionByName(
                _lines_to_chunks(lines.filter(self._is_large))
            )

        return PriceFileStream(self._scan_lines(reader), batch_to_chunks)

    def overlooked(self) -> list[str]:
        """List the price files that Spark skips as hidden because their names start with `_`."""
        hidden_paths = storage.glob_paths(self.spark, f"{self.location}/_*{SUFFIX}")
        return [path for path in hidden_paths if storage.is_file(self.spark, path)]

    def copies_of(self, paths: Sequence[str]) -> "PriceFolder":
        """Copy hidden files to a scratch folder and return a reader using their original names."""
        folder = storage.scratch_folder(self.spark, "overlooked")
        for path in paths:
            storage.copy_file(
                self.spark, path, f"{folder}/{_COPY_PREFIX}{path.rpartition('/')[2]}"
            )
        return type(self)(self.spark, folder, self._split_above, _COPY_PREFIX)

    def _with_copies(self) -> list["PriceFolder"]:
        hidden_paths = self.overlooked()
        return [self, self.copies_of(hidden_paths)] if hidden_paths else [self]

    def _listing(self) -> DataFrame:
        """List file sizes, adding a size-0 row per indexed file because scans skip empty files."""
        files = self._scan_files(self.spark.read)
        uris = small_table(self.spark, zip(files.inputFiles()), "uri string")
        zero_sizes = self._top_level(
            uris, col("uri"), lit(0).cast("long").alias("size_bytes")
        )
        return files.select(zero_sizes.columns).union(zero_sizes)

    def _pieces(self) -> DataFrame:
        files = self._scan_files(self.spark.read)
        if files.filter(self._is_large).isEmpty():
            return _files_to_chunks(files)
        lines = self._scan_lines(self.spark.read).filter(self._is_large)
        return _files_to_chunks(files.filter(~self._is_large)).unionByName(
            _lines_to_chunks(lines)
        )

    def _scan_files(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return self._scan(reader.format("binaryFile"), "content")

    def _scan_lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return self._scan(reader.format("text").option("lineSep", "\n"), "value")

    def _scan(
        self, reader: DataFrameReader | DataStreamReader, text_column: str
    ) -> DataFrame:
        metadata = col("_metadata")
        reader = reader.options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
        return self._top_level(
            reader.load(self.location),
            metadata["file_path"],
            metadata["file_size"].alias("size_bytes"),
            metadata["file_block_start"].alias("block_start"),
            col(text_column).cast("string").alias("content"),
        )

    def _top_level(self, df: DataFrame, uri: Column, *columns: Column) -> DataFrame:
        """Select rows from top-level files only, with the file name as `path`."""
        segments = split(uri, "/+")
        depth = size(split(lit(storage.full_uri(self.spark, self.location)), "/+"))
        # Escape `+`: it is literal in a URI path, but `url_decode` would decode it as a space.
        name = url_decode(replace(substring_index(uri, "/", -1), lit("+"), lit("%2B")))
        path = substr(name, lit(len(self._name_prefix) + 1)).alias("path")
        return df.filter(size(segments) == depth + 1).select(path, *columns)


class PackedDownload:
    """A download stored as a Parquet table with one row of `path` and `content` per file."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._rows = spark.read.schema(PACKED_FILE).parquet(location)

    def files(self) -> DataFrame:
        """List the `path` and `size_bytes` of every price file."""
        size_bytes = octet_length("content").cast("long").alias("size_bytes")
        return self._rows.filter(is_price_file(col("path"))).select("path", size_bytes)

    def pieces(self) -> DataFrame:
        """Read all price files as chunks."""
        return self._pieces_of(self._rows)

    def subscribe(self, max_files: int | None = None) -> PriceFileStream:
        """Stream price files as they arrive, at most `max_files` Parquet files per micro-batch."""
        packed_table = AppendTable(self.spark, self.location, PACKED_FILE)
        return PriceFileStream(packed_table.subscribe(max_files), self._pieces_of)

    def overlooked(self) -> list[str]:
        """Return an empty list, since Spark's hidden-file filter does not affect packed files."""
        return []

    @staticmethod
    def _pieces_of(files: DataFrame) -> DataFrame:
        """Chunk files in a single scan and repartition so large files are parsed in parallel."""
        return (
            _split_long_chunks(_files_to_chunks(files))
            .repartition("path", "start")
            .drop("start")
        )


Download = PriceFolder | PackedDownload


def open_download(spark: SparkSession, location: str) -> Download:
    """Open a location as a packed download if it ends in `.parquet`, otherwise as a folder."""
    if location.rstrip("/").endswith(".parquet"):
        return PackedDownload(spark, location)
    return PriceFolder(spark, location)


def read_bars(download: Download, largest: int | None = None) -> DataFrame:
    """Read raw bars from all price files, or only from the top `largest` files by size."""
    chunks = download.pieces()
    if largest is not None:
        selected_files = (
            largest_files(download.files(), largest).select("path").collect()
        )
        chunks = chunks.filter(col("path").isin([path for (path,) in selected_files]))
    return parse_bars(chunks)
