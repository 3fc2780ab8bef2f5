"""An exactly-once micro-batch sink for the store, and helpers for running streaming queries."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forecourt.session import session_settings
from forecourt.sources.folders import Folder
from forecourt.sources.scratch import short_lived_scratch
from forecourt.sources.store import StagedPart, Store, Table

TableWrites = Mapping[Table, DataFrame | StagedPart]


def build_store_writer(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], TableWrites],
) -> DataStreamWriter:
    """Build a writer that atomically commits the output of ``process_batch`` for each micro-batch.

    Each commit records its batch ID, which makes writes idempotent. If the stream stops after the
    commit but before checkpointing, the replayed batch is detected and skipped.
    """
    batch_id_key = f"{name}_batch"
    checkpoint = Folder(store.spark, f"{store.root}/checkpoints/{name}")
    if batch_id_key in store.notes and not checkpoint.has("offsets"):
        raise RuntimeError(
            f"{checkpoint.uri} is missing, so stored rows would be added again"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.notes.get(batch_id_key, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(f"{checkpoint.uri} is behind the stored tables")
        if batch_id > last_committed_id:
            with short_lived_scratch(store.spark):
                store.commit(
                    add=process_batch(batch_df), notes={batch_id_key: batch_id}
                )

    writer = stream_df.writeStream.foreachBatch(commit_batch)
    return writer.option("checkpointLocation", checkpoint.uri)


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start or resume a stream."""
    # By default, the file source launches one task per new file just to look up its size.
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    parallelism = spark.conf.get(conf_key, None) or str(
        spark.sparkContext.defaultParallelism
    )
    # A query copies the session config on start, so a temporary override is enough.
    with session_settings(spark, {conf_key: parallelism}):
        return writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Start or resume a stream, process all available data, and stop."""
    query = start(spark, writer.trigger(availableNow=True))
    try:
        query.awaitTermination()
    finally:
        query.stop()
