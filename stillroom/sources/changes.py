"""Merge-on-read tables that support frequent small upserts without a full rewrite.

Each batch of changes is written as a sequentially numbered segment, a Parquet directory named
``<first>-<last>-<attempt>``, and segments are merged at read time. Every ``COMPACTION_FAN_IN`` segments at one
level are compacted into one at the next, so a row is rewritten a logarithmic number of times and readers open few
segments. A segment is active if it has a completion marker and no larger segment supersedes it. Superseded
segments are retained for in-flight readers and can be expired later.
"""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stillroom import schemas
from stillroom.core import storage
from stillroom.core.relational import with_columns
from stillroom.sources.parquet import COMPLETION_MARKER, empty_table

COMPACTION_FAN_IN = 8


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that uses ``resolve`` to reduce rows, versioned by their ``batch`` column, to one per key.

    ``resolve`` must give the same result when rows are duplicated or already resolved. Concurrent writers are
    not supported.
    """

    schema: StructType
    resolve: Callable[[DataFrame], DataFrame]

    def merge(self, changes: DataFrame, path: str) -> None:
        """Upsert a batch of changes atomically. Safe to retry after a failure at any point."""
        spark = changes.sparkSession
        path = storage.qualify_path(spark, path)
        batch_id = max(
            (last + 1 for _, last, _ in _list_active_segments(path)), default=0
        )
        _write_segment(
            self.resolve(with_columns(changes, batch=f"{batch_id}L")),
            path,
            batch_id,
            batch_id,
        )
        span = 1
        while (batch_id + 1) % (span * COMPACTION_FAN_IN) == 0:
            span *= COMPACTION_FAN_IN
        if span > 1:
            _write_segment(
                self._since(spark, path, batch_id + 1 - span),
                path,
                batch_id + 1 - span,
                batch_id,
            )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._since(spark, storage.qualify_path(spark, path), 0).select(
            self.schema.names
        )

    def _since(self, spark: SparkSession, path: str, min_batch: int) -> DataFrame:
        schema = schemas.columns(self.schema, batch=schemas.LONG)
        folders = [
            storage.escape_glob(folder)
            for first, _, folder in _list_active_segments(path)
            if first >= min_batch
        ]
        return self.resolve(
            spark.read.schema(schema).parquet(*folders)
            if folders
            else empty_table(spark, schema)
        )


def _list_active_segments(path: str) -> list[tuple[int, int, str]]:
    matches = (
        re.fullmatch(r"(\d+)-(\d+)-\w+", entry.base_name)
        for entry in storage.list_folder(path)
    )
    segments = [
        (int(match[1]), int(match[2]), storage.join(path, match[0]))
        for match in matches
        if match
    ]
    active_segments, last_covered_batch = [], -1
    for first, last, folder in sorted(
        segments, key=lambda segment: (segment[0], -segment[1])
    ):
        if first > last_covered_batch and storage.exists(
            storage.join(folder, COMPLETION_MARKER)
        ):
            active_segments.append((first, last, folder))
            last_covered_batch = last
    return active_segments


def _write_segment(df: DataFrame, path: str, first_batch: int, last_batch: int) -> None:
    folder = storage.join(
        path, f"{first_batch:09d}-{last_batch:09d}-{uuid.uuid4().hex[:8]}"
    )
    df.write.parquet(folder)
    storage.write_file(storage.join(folder, COMPLETION_MARKER), b"")
