"""Helpers for reading file streams and starting streaming queries."""

import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# Keep state on disk rather than on the heap, since it may hold a key for every row ever seen. Commits upload only
# the changelog, writes skip the key lookup needed for row counts, and joins use one state store instead of four.
_STATE_DEFAULTS = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, max_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files of any age from a directory, with a soft limit of ``max_bytes`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader
    ).parquet(folder)


@contextlib.contextmanager
def use_rocksdb_state_store(
    spark: SparkSession, partitions: int | None = None
) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless the session already sets a provider.

    The number of state ``partitions`` is fixed when a query first starts and defaults to the session's
    ``spark.sql.shuffle.partitions``.
    """
    overrides = {} if spark.conf.get(_STATE_PROVIDER, None) else dict(_STATE_DEFAULTS)
    if partitions:
        overrides["spark.sql.shuffle.partitions"] = str(partitions)
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def append_to_table(
    stream: DataFrame, path: str, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet table. The file sink's metadata log provides exactly-once semantics."""
    return _start_query(
        stream.writeStream.format("parquet").option("path", path), checkpoint, interval
    )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. After a failure, the same batch is replayed."""
    return _start_query(
        stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def _start_query(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint)
