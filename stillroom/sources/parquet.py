"""Read and write partitioned and unpartitioned Parquet tables. Writes are idempotent by default."""

import posixpath
import re
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stillroom import schemas
from stillroom.core import storage
from stillroom.core.relational import with_columns
from stillroom.core.runtime import save, get_parallelism, temporary_tables
from stillroom.functions import sql

Partitions = Collection[str | None]

# Marker file indicating that a directory was fully written.
COMPLETION_MARKER = "_COMPLETE"

# Spark writes both nulls and empty strings to the default partition, so empty strings get their own sentinel.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EMPTY_PARTITION = "__EMPTY_TEXT__"
_TABLE_FILE_PATTERN = re.compile(r"\.?(part-|_SUCCESS|_temporary).*")
_WRITE_MODES = {
    "same": ("overwrite", "dynamic"),
    "all": ("overwrite", "static"),
    "nothing": ("append", "static"),
}


def read_manifest(spark: SparkSession, manifest: str | DataFrame) -> DataFrame:
    """Read a manifest from a path using its stored schema. A DataFrame is returned unchanged."""
    return (
        spark.read.parquet(storage.escape_glob(manifest))
        if isinstance(manifest, str)
        else manifest
    )


@temporary_tables()
def write_manifest(manifest: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return the saved copy. ``manifest`` may be derived from that table.

    Raises ``FileExistsError`` if the path holds anything other than a Parquet table, since Spark would delete it.
    """
    spark = manifest.sparkSession
    path = storage.qualify_path(spark, path)
    single_file = path.endswith(".parquet") and storage.is_file(path)
    existing = (
        {posixpath.basename(path)}
        if single_file
        else {entry.base_name for entry in storage.list_folder(path)}
    )
    if not single_file and (
        unexpected := [
            name for name in existing if not _TABLE_FILE_PATTERN.fullmatch(name)
        ]
    ):
        raise FileExistsError(
            f"{path} holds {unexpected[0]!r}, which isn't part of a table"
        )
    if existing and existing & {
        unquote(posixpath.basename(source)) for source in manifest.inputFiles()
    }:
        manifest = save(manifest)
    manifest.write.parquet(path, mode="overwrite")
    return spark.read.schema(manifest.schema).parquet(storage.escape_glob(path))


def write_partitions(
    df: DataFrame,
    path: str,
    by: Sequence[str] = ("run_id",),
    replace: str = "same",
    regroup: bool = True,
    files: int | None = None,
    format: str = "parquet",
    **options: str,
) -> None:
    """Write a table partitioned by the ``by`` columns.

    ``replace`` selects dynamic partition overwrite (``"same"``), full overwrite (``"all"``) or append (``"nothing"``).

    ``regroup`` adds a rebalance shuffle that splits large partitions across tasks and writes each small one as a
    single file. It is unnecessary for a single partition whose rows are already well distributed. If ``files`` is
    set, each partition's rows are hash-distributed across that many files instead.
    """
    path, (mode, overwrite_mode) = (
        storage.qualify_path(df.sparkSession, path),
        _WRITE_MODES[replace],
    )
    encoded_df = with_columns(
        df,
        **{
            name: f"if(string({name}) = '', '{_EMPTY_PARTITION}', string({name}))"
            for name in by
        },
    )
    if files:
        num_groups = get_parallelism(df.sparkSession) // files + 1
        row = f"struct({', '.join(map(sql.name, df.columns))})"
        partition_id_expr = f"pmod(hash({', '.join(by)}), {num_groups}) * {files} + pmod(hash(string({row})), {files})"
        output_df = encoded_df.repartitionById(
            num_groups * files, F.expr(partition_id_expr)
        )
    else:
        output_df = encoded_df.hint("rebalance", *by) if regroup else encoded_df
    output_df.write.save(
        path, format, mode, list(by), partitionOverwriteMode=overwrite_mode, **options
    )


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    values: Partitions | None = None,
    by: Sequence[str] = ("run_id",),
    format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a partitioned table, optionally pruned to the given ``values`` of its first partition column.

    Files in pruned partitions are never listed. Partition values are read as strings, so runs ``007`` and ``7``
    stay distinct. Without a schema, the other columns are inferred from the files, so at least one must exist.
    """
    path = storage.qualify_path(spark, path)
    all_folders = list_partition_folders(spark, path, by[0])
    folders = [
        storage.escape_glob(folder)
        for value, folder in all_folders.items()
        if values is None or value in values
    ]
    if schema is None:
        schema = (
            spark.read.option("mergeSchema", True)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
            .schema
        )
    schema = schemas.columns(schema, **dict.fromkeys(by, schemas.TEXT))
    if not folders:
        return empty_table(spark, schema)
    input_paths = (
        [storage.escape_glob(path)] if len(folders) == len(all_folders) else folders
    )
    df = spark.read.load(input_paths, format, schema, basePath=path, **options)
    return with_columns(
        df, **{name: f"if({name} = '{_EMPTY_PARTITION}', '', {name})" for name in by}
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {sql.name(field.name)}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def get_partition_values(df: DataFrame, by: str = "run_id") -> set[str | None]:
    """Collect the distinct partition values. Only one short string per partition reaches the driver."""
    return {value for (value,) in df.selectExpr(f"string({by})").distinct().collect()}


def list_partition_folders(
    spark: SparkSession, path: str, by: str = "run_id"
) -> dict[str | None, str]:
    """Map each stored partition value to its directory."""
    path, sentinels = storage.qualify_path(spark, path), {
        _NULL_PARTITION: None,
        _EMPTY_PARTITION: "",
    }
    names = (entry.base_name.partition("=") for entry in storage.list_folder(path))
    return {
        sentinels.get(value, unquote(value)): storage.join(path, f"{by}={value}")
        for key, _, value in names
        if key == by
    }


def mark_complete(
    spark: SparkSession, path: str, run_ids: Partitions, fingerprint: str
) -> None:
    """Write a completion marker containing ``fingerprint`` for each run. Overwriting a partition removes its marker."""
    for run_id, folder in list_partition_folders(spark, path).items():
        if run_id in run_ids:
            storage.write_file(
                storage.join(folder, COMPLETION_MARKER), fingerprint.encode()
            )


def read_completion_markers(
    spark: SparkSession, path: str, run_ids: Partitions
) -> dict[str | None, tuple[int, str]]:
    """Return the marker's modification time and fingerprint for each given run marked by ``mark_complete``."""
    folders = list_partition_folders(spark, path)
    markers = {
        run_id: storage.join(folders[run_id], COMPLETION_MARKER)
        for run_id in run_ids
        if run_id in folders
    }
    mtimes = {
        run_id: storage.get_mtime_ns(marker) for run_id, marker in markers.items()
    }
    return {
        run_id: (mtime, storage.read_file(markers[run_id]).decode())
        for run_id, mtime in mtimes.items()
        if mtime
    }
