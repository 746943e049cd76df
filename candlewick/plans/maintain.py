"""Incremental maintenance of stored bars and features for new, late and corrected bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from candlewick.operators import updates as merging
from candlewick.operators.features import feature_table
from candlewick.operators.histories import Histories
from candlewick.operators.ordered_groups import OrderedGroups
from candlewick.operators.updates import DAY_KEY
from candlewick.schemas import (
    BAR_UPDATE,
    CLEAN_BAR,
    LONG,
    REJECTED_UPDATE,
    UNSCALED_FEATURE_ROW,
)
from candlewick.sources.downloads import open_download, read_bars
from candlewick.sources.tables import AppendTable, LiveTable
from candlewick.storage import materialize

STORED_BAR = StructType([*CLEAN_BAR, StructField("update_id", LONG)])


class BarStore:
    """Tables of clean bars, unscaled features and rejected updates under one root path.

    Each step commits atomically and writes only the days it changes. To recover from an
    interrupted update batch, apply it again.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.bars = LiveTable(spark, f"{location}/bars", STORED_BAR, DAY_KEY)
        self.features = LiveTable(
            spark, f"{location}/features", UNSCALED_FEATURE_ROW, DAY_KEY
        )
        self.rejected = AppendTable(spark, f"{location}/rejected", REJECTED_UPDATE)

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> "BarStore":
        """Open an existing store. Raise if it is missing, so a wrong path is not read as empty."""
        store = cls(spark, location)
        if not store.bars.is_started():
            raise FileNotFoundError(f"there is no bar store at {location}")
        return store

    def load_bars(self, raw_bars: DataFrame) -> OrderedGroups:
        """Clean raw bars, overwrite the bar table, and return the skew plan for hot tickers.

        Rows are clustered by ticker history, which compresses well.
        """
        histories = Histories.of_raw_bars(raw_bars)
        self.bars.save(
            None, histories.all_rows().withColumn("update_id", lit(None).cast("long"))
        )
        return histories.groups

    def build_features(self, skew_plan: OrderedGroups | None = None) -> None:
        """Rebuild the full feature table from the stored bars.

        Pass the `skew_plan` returned by `load_bars` to avoid rescanning for hot tickers.
        """
        self.features.save(
            None, feature_table(Histories.of_clean_bars(self.bars.read(), skew_plan))
        )

    def merge_updates(self, updates: DataFrame, delivery: str) -> DataFrame:
        """Upsert a batch of raw updates into the bar table and return the latest valid updates."""
        self.rejected.append(merging.get_rejected_updates(updates), delivery)
        latest_updates = materialize(
            merging.get_latest_valid_updates(updates), "winning-updates"
        )
        self.bars.update(
            None, merging.resolve_latest_bars(self.bars.read(), latest_updates)
        )
        return latest_updates

    def refresh(self, updates: DataFrame, delivery: str) -> None:
        """Merge an update batch, then recompute only the feature rows it may have affected.

        Affected bars are selected from the pre-merge snapshot, because each scan of the merged
        table would repeat the join between all bars and the batch.
        """
        snapshot = self.bars.read()
        affected_days = merging.get_affected_days(
            snapshot, self.merge_updates(updates, delivery)
        )
        affected_bars = merging.get_affected_bars(
            snapshot, self.bars.last_written(), affected_days
        )
        bars = materialize(affected_bars, "affected-bars")
        self.features.update(
            None, merging.recompute_stale_features(bars), bars.filter("stale")
        )

    def compact(self) -> None:
        """Rewrite the bar and feature tables in full, making their older directories obsolete."""
        for table in (self.bars, self.features):
            table.save(None, table.read())


def build_store(spark: SparkSession, download: str, store: str) -> None:
    """Initialize a store with the clean bars and unscaled features from a download."""
    bar_store = BarStore(spark, store)
    skew_plan = bar_store.load_bars(read_bars(open_download(spark, download)))
    bar_store.build_features(skew_plan)


def apply_updates(spark: SparkSession, store: str, updates: str, delivery: str) -> None:
    """Merge a Parquet table of bar updates into a store's bars and features.

    `delivery` is the batch ID, which prevents a rerun from quarantining invalid rows twice.
    """
    updates_df = spark.read.schema(BAR_UPDATE).parquet(updates)
    BarStore.existing(spark, store).refresh(updates_df, delivery)
