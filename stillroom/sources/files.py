"""Read directory trees into DataFrames of (path, modified_at, length, content), and write rows back to files.

Spark's ``binaryFile`` source collects the whole listing on the driver, skips hidden and empty files, and is
read-only. Here, listing, reading and writing run on the executors, and listings are streamed in bounded batches.
"""

from collections.abc import Iterator
from itertools import batched, count

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stillroom import schemas
from stillroom.core import storage
from stillroom.core.batches import map_rows
from stillroom.core.runtime import (
    ship_package,
    get_parallelism,
    new_temporary_path,
    get_tuning_value,
)
from stillroom.functions import sql
from stillroom.functions.paths import is_image_file

_ENTRIES = schemas.columns(schemas.FILE_LISTING, unvisited=schemas.BOOLEAN)
_ENTRIES_PER_BATCH = 10_000


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list all files under ``root``. The result is empty if the directory doesn't exist.

    Each task traverses until its entry budget is exhausted and returns any unvisited directories. The next
    pass repartitions those, so even a single large subtree is listed in parallel.
    """
    ship_package(spark)
    budget = get_tuning_value(spark, "listedPerTask")
    listing_dir = new_temporary_path(spark, "listing")
    pending_dirs = spark.range(1, numPartitions=1).selectExpr(
        f"{sql.text(storage.qualify_path(spark, root))} AS path"
    )
    for pass_index in count():
        pass_dir = storage.join(listing_dir, f"pass={pass_index}")
        pending_dirs.mapInArrow(
            lambda batches: _walk_folders(batches, budget), _ENTRIES
        ).write.parquet(pass_dir)
        pending_dirs = (
            spark.read.schema(_ENTRIES)
            .parquet(pass_dir)
            .where("unvisited")
            .select("path")
        )
        if pending_dirs.isEmpty():
            break
        pending_dirs = pending_dirs.repartition(get_parallelism(spark))
    return (
        spark.read.schema(_ENTRIES)
        .parquet(listing_dir)
        .where("NOT unvisited")
        .selectExpr(*schemas.FILE_LISTING.names)
    )


def read_contents(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Add a ``content`` column with each file's bytes, or null if the path is null or the file is missing."""

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (None if path is None else storage.read_file(path),) for (path,) in rows
        )

    return map_rows(files, read, [path_col], schemas.columns(content=schemas.BINARY))


def repartition_files(listing: DataFrame) -> DataFrame:
    """Repartition a listing to limit the files per task and, if it has a ``length`` column, the bytes per task."""
    spark = listing.sparkSession
    length_expr = "length" if "length" in listing.columns else "0"
    num_files, num_bytes = listing.selectExpr(
        "count(*)", f"coalesce(sum({length_expr}), 0)"
    ).first()
    task_counts = num_files // get_tuning_value(
        spark, "filesPerTask"
    ), num_bytes // get_tuning_value(spark, "bytesPerTask")
    return listing.repartition(max(spark.sparkContext.defaultParallelism, *task_counts))


def read_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the image files under ``root``, including their contents. Other files are never opened."""
    return read_contents(
        repartition_files(list_files(spark, root).where(is_image_file("path")))
    )


def write_files(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Lazily write each row's ``content`` to its path, replacing that column with a ``written`` flag.

    Rows with null content are skipped. A failed write fails the task, and a retried task rewrites the same
    files. Materialize the result rather than evaluating it twice.
    """

    def write(rows: Iterator[tuple]) -> Iterator[tuple]:
        for path, content in rows:
            if content is not None:
                storage.write_file(path, content)
            yield (content is not None,)

    return map_rows(
        files,
        write,
        [path_col, "content"],
        schemas.columns(written=schemas.BOOLEAN),
        drops=["content"],
    )


def copy_files(files: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Lazily copy each file from ``source_col`` to ``target_col``, adding a ``written`` flag as in ``write_files``.

    Rows with a null target are skipped. The bytes never leave the Python worker. A missing source fails the task.
    """

    def copy(rows: Iterator[tuple]) -> Iterator[tuple]:
        for source_path, target_path in rows:
            if target_path is not None:
                if (content := storage.read_file(source_path)) is None:
                    raise FileNotFoundError(
                        f"{source_path} vanished before it was copied"
                    )
                storage.write_file(target_path, content)
            yield (target_path is not None,)

    return map_rows(
        files, copy, [source_col, target_col], schemas.columns(written=schemas.BOOLEAN)
    )


def _walk_folders(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    assigned_dirs = (path for batch in batches for path in batch["path"].to_pylist())
    for entries in batched(
        _iter_entries(assigned_dirs, budget), min(budget, _ENTRIES_PER_BATCH)
    ):
        yield pa.RecordBatch.from_pylist(entries, to_arrow_schema(_ENTRIES))


def _iter_entries(assigned_dirs: Iterator[str], budget: int) -> Iterator[dict]:
    """List each assigned directory in full, then descend into subdirectories until the entry budget is exhausted."""
    pending_dirs = []
    while folder := next(assigned_dirs, None) or (
        budget > 0 and pending_dirs and pending_dirs.pop()
    ):
        for entry in storage.list_folder(folder):
            budget -= 1
            path = storage.join(folder, entry.base_name)
            if entry.is_file:
                yield {
                    "path": path,
                    "modified_at": entry.mtime,
                    "length": entry.size,
                    "unvisited": False,
                }
            elif entry.type == FileType.Directory and not storage.is_symlink(path):
                if budget > 0:
                    pending_dirs.append(path)
                else:
                    yield {"path": path, "unvisited": True}
    yield from ({"path": path, "unvisited": True} for path in pending_dirs)
