"""Run a stream in micro-batches with exactly-once writes across restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hirestrata.session import unless_set
from hirestrata.sources.lakehouse import Lakehouse

# Late rows must not be dropped, so state never expires. RocksDB keeps it on disk and off the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking this metric would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    lake: Lakehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the streaming query `name`, calling `write_batch(batch_df, load_id)` for each micro-batch.

    `every` is the trigger interval, such as '10 minutes'. If omitted, the query processes all available files and
    stops. A micro-batch replayed after a restart has the same rows and load ID, so a table that has already committed
    that load skips it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint; including it keeps a new checkpoint from reusing old load IDs.
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_batch(batch_df, f"{name}-{query_id[:8]}-{batch_id:09d}")

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", lake.checkpoint_folder(name)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with unless_set(lake.spark, _STATE_DEFAULTS):
        return writer.foreachBatch(process_batch).start()
