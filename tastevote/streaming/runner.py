"""Run a streaming query that commits each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tastevote.sources.store import Change, Snapshot, open_snapshot
from tastevote.workspace import materialize, scratch_scope

# Takes the current snapshot and each stream's micro-batch as a keyword argument; returns the changes to commit.
BatchHandler = Callable[..., Mapping[str, Change]]

_BATCH_ID_PROPERTY = "batch_id"
# Keep state on disk with bounded memory usage, and checkpoint only each batch's changes.
_STATE_STORE_DEFAULTS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.boundedMemoryUsage": "true",
}
_start_lock = Lock()


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger interval and batch size for a streaming job.

    By default the job processes all available data and stops; the next run resumes from the checkpoint. With
    an `interval` such as '1 minute' it keeps running. Event ids are retained indefinitely in RocksDB, so
    files may arrive in any order and late events are never dropped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


DEFAULT_TRIGGER = TriggerSettings()


def run_streams(
    streams: Mapping[str, DataFrame],
    handler: BatchHandler,
    location: str,
    trigger: TriggerSettings = DEFAULT_TRIGGER,
) -> Snapshot:
    """Process each micro-batch of `streams` with `handler` and return the final snapshot at `location`.

    Aggregated streams emit only the rows updated by a batch. A batch's tables are committed atomically
    with its id, so replaying a batch after a restart is idempotent.
    """
    tagged_streams = [
        stream.selectExpr(f"struct(*) AS {name}") for name, stream in streams.items()
    ]
    combined_stream = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_streams,
    )
    spark = combined_stream.sparkSession
    state = open_snapshot(spark, location)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal state
        with scratch_scope(spark):
            # Spark updates its state store only as a batch is consumed, so even a replayed batch must be read in full.
            materialized_df = materialize(batch_df, spark)
            if (
                _BATCH_ID_PROPERTY not in state.properties
                or state.properties[_BATCH_ID_PROPERTY] < batch_id
            ):
                batches_by_stream = {
                    name: materialized_df.filter(f"{name} IS NOT NULL").select(
                        f"{name}.*"
                    )
                    for name in streams
                }
                state = state.commit(
                    handler(state, **batches_by_stream), {_BATCH_ID_PROPERTY: batch_id}
                )

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = (
        combined_stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger_options)
    )
    query = _start_query(
        spark, writer.option("checkpointLocation", f"{location}/checkpoint")
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if _BATCH_ID_PROPERTY not in state.properties:
        # No data has arrived yet. Commit an empty batch so that the tables exist for readers.
        commit_batch(spark.createDataFrame([], combined_stream.schema), -1)
    return state


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with state store defaults, set only temporarily because a query copies the session config at startup."""
    defaults = {
        f"spark.sql.streaming.stateStore.{name}": value
        for name, value in _STATE_STORE_DEFAULTS.items()
    }
    with _start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
