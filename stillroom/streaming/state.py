"""Per-key row history for streams, backed by Spark's state store.

A micro-batch reads and writes state only for its own keys, so its cost does not grow with the age
of the stream. The state comes from a native aggregation: rows are partially aggregated before the
shuffle, no Python workers are needed, and a replayed batch starts from its original state version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillroom.sources.files import checkpoint_df
from stillroom.streaming.runner import run_available_now


def for_each_changed_key(
    df: DataFrame,
    keys: Sequence[str],
    out_dir: str,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call ``handler`` with one row per key updated by a micro-batch, and the batch ID.

    ``seen`` holds the key's rows so far as structs of the non-key columns; ``seen_before`` holds
    only those from earlier batches. Rows are deduplicated within a batch. Choose keys with few
    distinct rows: state never expires, because arbitrarily late rows must be included.
    """
    content = F.struct(*(name for name in df.columns if name not in keys)).alias(
        "content"
    )
    # In a streaming query, current_timestamp() is the batch timestamp and is stable across replays.
    entry = F.struct(content, F.current_timestamp().alias("batch_time")).alias(
        "arrival"
    )
    state_df = (
        df.select(*keys, entry)
        .groupBy(*keys)
        .agg(F.collect_set("arrival").alias("kept"))
    )
    prior = "filter(kept, arrival -> arrival.batch_time != current_timestamp())"
    changed_df = state_df.selectExpr(
        *keys, "kept.content AS seen", f"{prior}.content AS seen_before"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch to commit its state, even if its output is already stored.
        handler(checkpoint_df(batch_df), batch_id)

    run_available_now(
        changed_df.writeStream.outputMode("update").foreachBatch(process_batch), out_dir
    )
