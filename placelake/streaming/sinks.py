"""Streaming sinks that write to the lake."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from placelake.lake import Lake, Table
from placelake.lake.folders import Folder
from placelake.lake.scratch import create_scratch_folder, scratch_scope, store_in
from placelake.lake.store import RETAINED_WRITES

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"

BatchHandler = Callable[[Lake, DataFrame], None]


def append_stream(
    stream: DataFrame, lake: Lake, table: Table, interval: str | None
) -> StreamingQuery:
    """Append ``stream`` to ``table`` with exactly-once semantics, using Spark's file sink."""
    writer = (
        stream.selectExpr(*table.columns)
        .writeStream.format("parquet")
        .option("path", lake.folder(table).uri)
    )
    return _start_query(writer, lake, table.name, interval)


def read_appended(lake: Lake, table: Table) -> DataFrame:
    """Read the rows of all batches committed by ``append_stream``."""
    folder = lake.folder(table)
    return (
        lake.spark.read.schema(table.schema).parquet(folder.uri)
        if folder.exists()
        else lake.empty(table)
    )


def for_each_batch(
    stream: DataFrame,
    lake: Lake,
    job_name: str,
    handler: BatchHandler,
    interval: str | None,
) -> StreamingQuery:
    """Call ``handler`` with the rows added or updated in each micro-batch.

    The lake passed to the handler accepts one write per table per batch, so replaying a batch after a failure is
    idempotent. The job's own superseded writes are expired after each batch.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(lake.once(f"{job_name}-{batch_id}"), batch)
        lake.expire(RETAINED_WRITES)

    return _start_query(
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        lake,
        job_name,
        interval,
    )


def merge_stream(
    stream: DataFrame,
    lake: Lake,
    job_name: str,
    merge: BatchHandler,
    interval: str | None,
    preprocess: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Like ``for_each_batch``, but apply ``preprocess`` to each batch and call ``merge`` only on non-empty results.

    The result is materialized first, so the batch and its state are computed once however often ``merge`` reads it.
    """

    def materialize_and_merge(lake: Lake, batch: DataFrame) -> None:
        materialized_df = store_in(
            create_scratch_folder(lake.spark, "batch"), preprocess(batch)
        )
        if not materialized_df.isEmpty():
            merge(lake, materialized_df)

    return for_each_batch(stream, lake, job_name, materialize_and_merge, interval)


def _start_query(
    writer: DataStreamWriter, lake: Lake, job_name: str, interval: str | None
) -> StreamingQuery:
    """Start a checkpointed streaming query.

    State grows with the data, so the default is one RocksDB state store per core. Session settings take precedence.
    """
    spark = lake.spark
    owners_dir = Folder(lake.spark, lake.root) / "streams" / job_name
    _validate_checkpoint_owner(
        owners_dir, Folder(spark, lake.checkpoint_location(job_name))
    )
    default_conf = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    unset_keys = [key for key in default_conf if spark.conf.get(key, None) is None]
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    try:
        for key in unset_keys:
            spark.conf.set(key, default_conf[key])
        query = writer.option(
            "checkpointLocation", lake.checkpoint_location(job_name)
        ).start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    (owners_dir / query.id).create()
    return query


def _validate_checkpoint_owner(owners_dir: Folder, checkpoint_dir: Folder) -> None:
    """Raise if the lake has a query registered for this job and the checkpoint does not belong to it.

    A new checkpoint restarts batch IDs at 0, so the tables would mistake new batches for replays and drop them.
    """
    known_query_ids = owners_dir.names()
    query_id = json.loads(checkpoint_dir.read_text("metadata") or "{}").get("id")
    if known_query_ids and query_id not in known_query_ids:
        raise RuntimeError(
            f"the lake holds batches of the stream {known_query_ids[0]}, but {checkpoint_dir.uri} is not its checkpoint; "
            "restore that, or replay the input into a new lake"
        )
