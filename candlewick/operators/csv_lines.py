"""Parse lines from CSV files too large for one task, including multiline quoted fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
)

from candlewick.functions import csv_text
from candlewick.operators.hot_groups import salted_lookup_join
from candlewick.operators.ordered_groups import SUM, OrderedGroups
from candlewick.storage import materialize


def reassemble_csv_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the `non_empty_lines` of each file, given its `content` split on line feeds.

    Input rows carry the file `path`, the `block_start` of the file split they were read from,
    and a `position` to sort by. Each output `line` has the same three columns.
    """
    if not raw_lines.filter(csv_text.may_open_field(col("content"))).isEmpty():
        return _merge_multiline_records(materialize(raw_lines, "csv-lines"))
    line = regexp_replace("content", r"\r\z", "").alias("line")
    return raw_lines.select("path", "block_start", "position", line).filter(
        col("line") != ""
    )


def _merge_multiline_records(raw_lines: DataFrame) -> DataFrame:
    """Concatenate rows that a quoted field may span, then split the result into CSV records.

    A multiline field can only run from one row with an unpaired quote to the next such row. Any
    other line break ends a record regardless of earlier content, so no task needs a whole file.
    """
    content = col("content")
    segment_id = col("stretch")
    files = OrderedGroups.of(raw_lines, ["path"], ["position"])
    flagged = raw_lines.withColumn(
        "stretch", csv_text.has_unpaired_quote(content).cast("long")
    )
    rows = materialize(files.running(flagged, {"stretch": SUM}), "csv-stretches")

    opened = rows.filter(csv_text.may_open_field(content)).select("path", segment_id)
    closed = rows.filter(csv_text.may_close_field(content)).select(
        "path", segment_id - 1
    )
    quoted = opened.intersect(closed).withColumn("ends", lit(0))
    rows = salted_lookup_join(rows, quoted, ["path", "stretch"], "left").fillna(
        {"ends": 1}
    )
    rows = files.running(
        files.settled(rows).withColumn("n_ended", col("ends")), {"n_ended": SUM}
    )

    sorted_lines = sort_array(collect_list(struct("position", "content")))["content"]
    merged = rows.groupBy("path", (col("n_ended") - col("ends")).alias("number")).agg(
        F.min("block_start").alias("block_start"),
        # Prepend a newline so the text is not parsed as the start of a file.
        concat(lit("\n"), array_join(sorted_lines, "\n")).alias("content"),
    )
    lines = merged.select(
        "*", posexplode(csv_text.non_empty_lines(content)).alias("i", "line")
    )
    return lines.select(
        "path", "block_start", struct("number", "i").alias("position"), "line"
    )
