"""Helpers for running streaming queries that write to stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from offerlake.sources.scratch import scratch_scope
from offerlake.sources.stored_table import StoredTable

BatchJob = Callable[[DataFrame, int], None]

# Use RocksDB: the default state store keeps a partition's state on heap and copies it every batch.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def catch_up(
    stream_df: DataFrame, checkpoint: str, job: BatchJob, mode: str = "append"
) -> None:
    """Call `job(batch_df, batch_id)` for every micro-batch available since the checkpoint.

    Scratch tables created during a batch are cleaned up when it ends.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            job(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def process_available_updates(
    aggregated_df: DataFrame, checkpoint: str, job: BatchJob
) -> None:
    """Run `catch_up` on a streaming aggregation, passing each batch's updated groups to `job`.

    `job` must consume the whole batch, even on replay, because that is what commits the state.
    The session is configured to use the RocksDB state store unless a provider is already set.
    """
    conf = aggregated_df.sparkSession.conf
    for key, value in _STATE_STORE_SETTINGS.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    catch_up(aggregated_df, checkpoint, job, "update")


def process_available_to_table(
    stream_df: DataFrame, table: StoredTable, job: BatchJob
) -> None:
    """Run `catch_up` with a job whose final action commits its batch id to `table`.

    Spark replays the last batch after a restart; it is skipped if already committed.
    The checkpoint is stored under the table path, as batch ids are only valid for that checkpoint.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            job(batch_df, batch_id)

    catch_up(stream_df, f"{table.path}/_checkpoint", process_if_uncommitted)
