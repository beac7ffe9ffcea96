"""Shuffle-free, row-wise Python processing over size-limited Arrow batches."""

import contextlib
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stillroom.core.runtime import ship_package

# Spark limits input batches but not output batches, and a small input image can produce a large output.
MAX_OUTPUT_BATCH_BYTES = 4 << 20

# Each worker holds several copies of a batch, and a task runs one worker per Python operator.
MAX_INPUT_BATCH_BYTES = 2 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    input_cols: Sequence[str],
    added_schema: StructType,
    drops: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in ``added_schema``, replacing existing columns with the same name.

    ``func`` receives an iterator of ``input_cols`` tuples for a whole partition and must yield one tuple per row.
    """
    ship_package(df.sparkSession)
    passthrough_schema = StructType(
        [
            field
            for field in df.schema
            if field.name not in (*drops, *added_schema.names)
        ]
    )
    passthrough_names = passthrough_schema.names
    added_names = added_schema.names
    added_types = [to_arrow_type(field.dataType) for field in added_schema]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches = deque()

        def iter_rows() -> Iterator[tuple]:
            for input_batch in filter(len, batches):
                pending_batches.append(input_batch)
                yield from zip(*(input_batch[name].to_pylist() for name in input_cols))

        output_rows = iter(func(iter_rows()))
        for first_row in output_rows:
            batch, offset = pending_batches.popleft(), 0
            for chunk in _batch_by_size(
                chain([first_row], islice(output_rows, len(batch) - 1))
            ):
                passthrough_arrays = [
                    batch[name].slice(offset, len(chunk)) for name in passthrough_names
                ]
                added_arrays = [
                    pa.array(values, arrow_type)
                    for values, arrow_type in zip(zip(*chunk), added_types)
                ]
                yield pa.record_batch(
                    passthrough_arrays + added_arrays,
                    names=passthrough_names + added_names,
                )
                offset += len(chunk)

    return df.mapInArrow(
        map_batches, StructType(passthrough_schema.fields + added_schema.fields)
    )


@contextlib.contextmanager
def limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Within this context, flush each Arrow batch to Python as soon as it reaches ``MAX_INPUT_BATCH_BYTES``."""
    previous_value = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    limit = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(previous_value)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, min(limit, MAX_INPUT_BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_value)


def timed(func: Callable, *args) -> tuple:
    """Call ``func`` and return its result and the elapsed time in milliseconds."""
    start_time = time.perf_counter()
    return func(*args), 1000 * (time.perf_counter() - start_time)


def _batch_by_size(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(
            len(value) if isinstance(value, bytes) else getattr(value, "nbytes", 0)
            for value in row
        )
        if batch_bytes >= MAX_OUTPUT_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
