"""Run streaming queries with the available-now trigger, exactly once across restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def run_available_now(writer: DataStreamWriter, out_dir: str) -> None:
    """Process all new input and stop, storing the query checkpoint under ``out_dir``."""
    query = writer.option("checkpointLocation", f"{out_dir}/progress").trigger(
        availableNow=True
    )
    query.start().awaitTermination()


def for_each_batch(
    stream_df: DataFrame, out_dir: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handler`` with each micro-batch and its batch ID.

    An interrupted batch is replayed with the same ID. To be idempotent, a handler should append
    to its versioned tables under that ID and read only the versions that precede it.
    """
    run_available_now(stream_df.writeStream.foreachBatch(handler), out_dir)
