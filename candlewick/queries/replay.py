"""Helpers for replaying a stored topic through a streaming job in a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.storage import scratch_folder
from candlewick.streaming.boards import Board
from candlewick.streaming.runner import StreamRun, wait_for


def create_scratch_stream(spark: SparkSession, name: str) -> tuple[str, StreamRun]:
    """Return a new output path and a run with a fresh checkpoint that stops once caught up."""
    scratch_dir = scratch_folder(spark, name)
    return f"{scratch_dir}/output", StreamRun(f"{scratch_dir}/checkpoint")


def read_final_rows(board: Board) -> DataFrame:
    """Wait for the streaming query to terminate, then read its output table."""
    wait_for(board.query)
    return board.table.read()
