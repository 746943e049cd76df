"""Ordered per-ticker rows, for computing lags and moving averages without skew from hot tickers."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, row_number, substr

from candlewick.operators.cleaning import filter_valid_bars
from candlewick.operators.hot_groups import repartition_for_window, estimate_group_sizes
from candlewick.operators.ordered_groups import (
    CHUNK,
    SUM,
    OrderedGroups,
    sample_for_boundaries,
)
from candlewick.schemas import BAR_COLUMNS, BAR_ORDER
from candlewick.storage import materialize

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]

_RANK, _SEAM, _EDGE = "_rank", "_seam", "_edge"

# Raw values lost when a bar is cast. Bars that differ only in these columns are not duplicates.
_RAW_DETAILS = ("_time_text", "_exact_volume")


def _typed_with_details(raw: DataFrame) -> DataFrame:
    details = (substr("date", lit(len("yyyy-MM-dd") + 1)), col("volume"))
    return filter_valid_bars(
        raw.select(*BAR_COLUMNS).withColumns(dict(zip(_RAW_DETAILS, details)))
    )


@dataclass(frozen=True)
class Histories:
    """Rows split between `ordinary` tickers and `hot` (skewed) tickers, if any."""

    groups: OrderedGroups
    ordinary: DataFrame
    hot: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, groups: OrderedGroups) -> "Histories":
        """Split arbitrary rows into ordinary and hot tickers according to `groups`."""
        if not groups.is_split:
            return cls(groups, rows)
        return cls(groups, rows.filter(~groups.is_hot), rows.filter(groups.is_hot))

    @classmethod
    def of_clean_bars(
        cls, clean: DataFrame, raw_groups: OrderedGroups | None = None
    ) -> "Histories":
        """Build histories from bars that are already clean, such as a stored table.

        If the bars came from `of_raw_bars`, pass its `groups` as `raw_groups` to avoid resampling.
        """
        bars = clean.select(*BAR_COLUMNS)
        if raw_groups is None:
            return cls.of(bars, OrderedGroups.of(bars, ["ticker"], BAR_ORDER))
        # `raw_groups` also sorts by the raw detail columns, which clean bars no longer have.
        placeholders = dict(zip(_RAW_DETAILS, (lit(""), lit(0.0))))
        return cls.of(bars.withColumns(placeholders), raw_groups)

    @classmethod
    def of_raw_bars(cls, raw: DataFrame) -> "Histories":
        """Build histories with the same rows as `clean_bars`, using one fewer shuffle.

        Duplicates are adjacent once sorted, so ordinary tickers are deduplicated in the shuffle
        and sort that their windows already require. Hot tickers are deduplicated with an
        aggregation, which removes large numbers of duplicates map-side before the shuffle.
        """
        keys = ["ticker"]
        order_by = (*BAR_ORDER, *_RAW_DETAILS)
        groups = OrderedGroups(keys, order_by)
        hot_bars = None
        hot_groups, n_ordinary = estimate_group_sizes(raw, keys)
        if hot_groups is not None:
            sample = _typed_with_details(sample_for_boundaries(raw, hot_groups))
            groups = OrderedGroups.cutting(hot_groups, sample, keys, order_by)
            hot_bars = _typed_with_details(raw.filter(hot_groups.contains)).distinct()
            raw = raw.filter(~hot_groups.contains)
        window = groups.group_window()
        is_first_occurrence = row_number().over(window) == F.rank().over(window)
        typed = repartition_for_window(_typed_with_details(raw), keys, n_ordinary)
        ordinary = typed.withColumn("_first", is_first_occurrence).filter("_first")
        return cls(groups, ordinary.drop("_first"), hot_bars)

    def all_rows(self) -> DataFrame:
        """Return the union of the ordinary and hot rows."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def with_neighbours(
        self,
        build_columns: WindowColumns,
        before: int = 0,
        after: int = 0,
        place: str | None = None,
    ) -> DataFrame:
        """Add window columns that use at most `before` preceding and `after` following rows.

        `build_columns` creates them from a window spec. `place`, if given, names an extra column
        for the row number within each ticker.
        """
        window = self.groups.group_window()
        row_numbers = {place: row_number().over(window).cast("long")} if place else {}
        result = self.ordinary.withColumns({**build_columns(window), **row_numbers})
        if self.hot is None:
            return result
        return result.unionByName(
            self._across_chunks(build_columns, before, after, place)
        )

    def _across_chunks(
        self, build_columns: WindowColumns, before: int, after: int, place: str | None
    ) -> DataFrame:
        """Compute window columns for the hot rows per chunk, in a single materialized pass.

        Rows whose window crosses a chunk boundary (`_SEAM`) are recomputed separately over the
        few rows on either side of each boundary (`_EDGE`), which cover their entire window.
        """
        chunked = self.groups.chunked(self.hot)
        window = self.groups.chunk_window()
        rank = row_number().over(window).cast("long")

        def near_boundary(from_start: int, from_end: int) -> Column:
            return (rank <= from_start) | lead(CHUNK, from_end).over(window).isNull()

        span = before + after
        markers = {
            _RANK: rank,
            _SEAM: near_boundary(before, after),
            _EDGE: near_boundary(span, span),
        }
        marked = materialize(
            chunked.withColumns({**build_columns(window), **markers}), "hot-rows"
        )
        edge_window = Window.partitionBy(*self.groups.keys).orderBy(CHUNK, _RANK)
        boundary_rows = (
            marked.filter(_EDGE).withColumns(build_columns(edge_window)).filter(_SEAM)
        )
        result = marked.filter(~col(_SEAM)).unionByName(boundary_rows)
        if place:
            ranked = result.withColumn(place, col(_RANK))
            increments = marked.withColumn(place, lit(1))
            result = self.groups.add_earlier_chunks(ranked, increments, {place: SUM})
        return result.drop(CHUNK, *markers)


Bars = DataFrame | Histories


def as_histories(bars: Bars) -> Histories:
    """Convert a DataFrame of clean bars to `Histories`; return existing `Histories` unchanged."""
    return bars if isinstance(bars, Histories) else Histories.of_clean_bars(bars)
