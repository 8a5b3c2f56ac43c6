"""File sources, deduplication and sinks shared by the streaming jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyward.functions.columns import sums
from tallyward.operators.joins import join_parent
from tallyward.session import checkpoint
from tallyward.sources import StoredTable
from tallyward.sources.schemas import SCHEMAS

# Caps the micro-batch size, and so the data a hot key can send to one task. A backlog is split into several batches.
BATCH_BYTES = 8 * 1024**3

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, folder: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a source table as a file stream. The braces make the path a glob, so it can also match a single file."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Include files regardless of age: a late-arriving file may keep its original modification time.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{folder}/{{{table_name}.parquet}}"
    )


def deduplicate_stream(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per key over the stream's entire history. Rows that share a key must be identical.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, so each task deduplicates locally first.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(key))


def append_to_folder(
    df: DataFrame, path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet folder. The file sink's commit log guarantees exactly-once output."""
    return _start(
        df.sparkSession,
        df.writeStream.format("parquet").option("path", path),
        path,
        trigger_interval,
    )


def upsert_into_table(
    totals: DataFrame,
    table: StoredTable,
    trigger_interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Apply ``transform`` to the groups updated by each micro-batch and upsert them into ``table``.

    The rows hold totals rather than increments, so replaying a batch after a restart is idempotent.
    """
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda updates, _: table.upsert(transform(updates))
    )
    return _start(totals.sparkSession, writer, table.path, trigger_interval)


def accumulate_into_table(
    df: DataFrame,
    table: StoredTable,
    trigger_interval: str | None,
    summarize: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Aggregate each micro-batch with ``summarize`` and add it to the running totals, writing only affected keys.

    The table stores the last batch ID with its rows, so a batch replayed after a restart is not double-counted.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be computed, because that is what updates the state store.
        increments = checkpoint(summarize(batch))
        if table.note().get("batch") != batch_id:
            if table.exists():
                batch_keys = increments.select(table.key).distinct()
                increments = increments.unionByName(
                    join_parent(
                        table.read(),
                        batch_keys,
                        table.key,
                        "left_semi",
                        nulls_match=True,
                    )
                )
            totals = increments.groupBy(table.key).agg(
                *sums(*increments.drop(*table.key).columns)
            )
            table.upsert(
                totals.selectExpr(
                    [f"cast({name} as {dtype})" for name, dtype in increments.dtypes]
                ),
                batch=batch_id,
            )

    return _start(
        df.sparkSession,
        df.writeStream.foreachBatch(merge_batch),
        table.path,
        trigger_interval,
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for each query to terminate, stopping all of them if one raises an error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query with a ``trigger_interval`` such as '1 minute'. Without one, process available data and stop."""
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with _apply_default_settings(spark, STATE_SETTINGS | shuffle_settings):
        return writer.option("checkpointLocation", f"{path}.checkpoint").start()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings not already set on the session. A query keeps the settings it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
