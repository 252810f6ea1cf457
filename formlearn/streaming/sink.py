"""Exactly-once delivery of micro-batches into a folder of committed batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from formlearn.session import parallelism, temporary_settings
from formlearn.sources.batches import Batch, BatchFolder
from formlearn.sources.storage import scratch_scope

# Keep state on executor disks instead of the JVM heap, and upload only the changelog.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


def stream_checkpoint_path(store: BatchFolder) -> str:
    """Return the checkpoint location (logs and state) of the stream that writes to `store`."""
    return f"{store.folder}/checkpoint"


def run_stream(
    stream: DataFrame,
    store: BatchFolder,
    write_batch: Callable[[DataFrame, Batch], object],
    poll_seconds: int | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Write each micro-batch's tables with `write_batch` and commit them under the batch id.

    After a crash Spark replays the last micro-batch with the same id and rows. If that id was
    already committed the replay is skipped; otherwise no output from the failed attempt is visible.

    A `stateful` stream aggregates in Spark's state store, and each batch holds only updated rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.has(batch_id):
            with scratch_scope(store.spark), store.commit(batch_id) as batch:
                write_batch(batch_df, batch)
        elif stateful:
            # The state store is only updated if the batch is evaluated, so force a no-op write.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(
        "update" if stateful else "append"
    ).foreachBatch(process_batch)
    if poll_seconds:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    # By default Spark launches one task per file in a batch just to look up its size.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism(
            store.spark
        )
    }
    with temporary_settings(
        store.spark, listing_conf | _STATE_STORE_CONF if stateful else listing_conf
    ):
        query = writer.option(
            "checkpointLocation", stream_checkpoint_path(store)
        ).start()
        query.awaitTermination()
    return query
