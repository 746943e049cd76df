"""Remove marked spans from the documents in a block."""

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa

from candlewick.llm.arrays import lengths_to_offsets, find_runs, iter_slices
from candlewick.llm.tasks import column_to_numpy

MARKS_SCHEMA = "block long, start long, stop long"
SPANS_TYPE = "array<struct<start: long, stop: long>>"


@dataclass(frozen=True)
class Removals:
    """Merged spans to remove, with positions relative to the start of the block."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: (
        np.ndarray
    )  # Start offset of each document, followed by the end offset of the last

    @classmethod
    def of(cls, spans: pa.Table, bounds: np.ndarray) -> "Removals":
        """Merge overlapping or adjacent spans within each document."""
        spans = spans.sort_by("start")
        starts = column_to_numpy(spans, "start")
        max_stops = np.maximum.accumulate(column_to_numpy(spans, "stop"))
        group_ids = np.cumsum(starts > np.roll(max_stops, 1))
        run_starts, run_lengths = find_runs(
            group_ids, np.searchsorted(bounds, starts, side="right")
        )
        return cls(starts[run_starts], max_stops[run_starts + run_lengths - 1], bounds)

    @property
    def _offsets(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.bounds)

    def n_removed(self) -> np.ndarray:
        """Return the number of positions removed from each document."""
        return np.diff(lengths_to_offsets(self.stops - self.starts)[self._offsets])

    def spans(self) -> pa.ListArray:
        """Return each document's removed spans, relative to the start of that document."""
        doc_starts = np.repeat(self.bounds[:-1], np.diff(self._offsets))
        fields = [self.starts - doc_starts, self.stops - doc_starts]
        spans = pa.StructArray.from_arrays(fields, ["start", "stop"])
        return pa.ListArray.from_arrays(self._offsets.astype(np.int32), spans)

    def remainders(
        self, data: bytes, byte_offsets: np.ndarray | None = None
    ) -> list[bytes]:
        """Return each document's bytes with the spans removed.

        If positions are not measured in bytes, `byte_offsets` maps them to offsets in `data`.
        """
        starts = np.sort(np.concatenate((self.bounds[:-1], self.stops)))
        stops = np.sort(np.concatenate((self.starts, self.bounds[1:])))
        if byte_offsets is not None:
            starts = byte_offsets[starts]
            stops = byte_offsets[stops]
        kept_slices = iter_slices(data, starts, stops)
        return [
            b"".join(islice(kept_slices, n_spans + 1))
            for n_spans in np.diff(self._offsets).tolist()
        ]
