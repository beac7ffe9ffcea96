"""Cluster runtime helpers: shared scratch storage, shipping this package to workers, and size estimation."""

import contextlib
import functools
import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stillroom.core import storage

# Defaults for the spark.stillroom.<name> session settings. They affect execution plans, never results.
TUNING_DEFAULTS = {
    "smallInputBytes": 8 << 20,
    "rowsPerSlice": 20_000,
    "broadcastRows": 100_000,
    "listedPerTask": 100_000,
    "bytesPerTask": 32 << 20,
    "filesPerTask": 2000,
    "pixelsPerTask": 32_000_000,
    "modelPixelsPerTask": 1_000_000_000,
}

_UNKNOWN_SIZE = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_package = weakref.WeakSet()
_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def get_tuning_value(spark: SparkSession, name: str) -> int:
    """Return a tuning setting from the session config, falling back to ``TUNING_DEFAULTS``."""
    return int(spark.conf.get(f"spark.stillroom.{name}", str(TUNING_DEFAULTS[name])))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return storage.qualify_path(spark, folder) if folder else _get_local_folder()


@functools.cache
def _get_local_folder() -> str:
    return tempfile.mkdtemp(prefix="stillroom-")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return storage.join(
        get_shared_folder(spark), f"stillroom-{label}-{uuid.uuid4().hex}"
    )


def new_temporary_path(spark: SparkSession, label: str) -> str:
    """Return a scratch path and register it for cleanup by the enclosing ``temporary_tables`` block, if any."""
    path = new_scratch_path(spark, label)
    _temporary_folders.get([]).append(path)
    return path


def save(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder so that it survives executor loss."""
    return _save_at(df, new_temporary_path(df.sparkSession, "table"))


def _save_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Its shuffle files are no longer needed and are cleaned up eagerly."""
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(df.schema).parquet(path)


def save_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse unless it is small, in which case recomputing is faster than writing."""
    return df if is_small(df) else save(df)


@contextlib.contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the temporary tables created in this context. The job's result must no longer depend on them."""
    token = _temporary_folders.set([])
    try:
        yield
    finally:
        temp_paths = _temporary_folders.get()
        _temporary_folders.reset(token)
        for path in temp_paths:
            storage.remove_folder(path)


def materialize_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate tables."""

    @functools.wraps(operator)
    def wrapper(df: DataFrame, /, *args, **kwargs) -> DataFrame:
        path = new_temporary_path(df.sparkSession, "table")
        with temporary_tables():
            return _save_at(operator(df, *args, **kwargs), path)

    return wrapper


def write_shared_archive(
    spark: SparkSession, name: str, members: dict[str, bytes]
) -> str:
    """Write a zip archive to the shared folder and return its path."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for member, content in members.items():
            archive.writestr(member, content)
    path = storage.join(new_scratch_path(spark, "code"), f"{uuid.uuid4().hex}-{name}")
    storage.write_file(path, buffer.getvalue())
    return path


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the workers once per SparkContext. If it runs from an archive, it is already shipped."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package = Path(__file__).parents[1]
    if package.is_dir():
        sources = {
            path.relative_to(package.parent).as_posix(): path.read_bytes()
            for path in package.rglob("*.py")
        }
        sc.addPyFile(write_shared_archive(spark, "stillroom.zip", sources))
    _contexts_with_package.add(sc)


def estimate_input_bytes(df: DataFrame, unknown: int = _UNKNOWN_SIZE) -> int:
    """Estimate the input size of ``df`` without running a job. Sources with no size statistics count as ``unknown``."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(i).computeStats().sizeInBytes()))
        for i in range(sources.size())
    )
    return sum(size if size < _UNKNOWN_SIZE else unknown for size in sizes)


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough for a single task, so skew is not a concern."""
    return estimate_input_bytes(df) <= get_tuning_value(
        df.sparkSession, "smallInputBytes"
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for expensive per-row work: the shuffle partition count, but at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to give every core a split. Larger inputs are not shuffled."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_input_bytes(df) <= cores * get_tuning_value(spark, "bytesPerTask")
        else df
    )
