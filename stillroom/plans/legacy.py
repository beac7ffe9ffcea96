"""Read and import legacy datasets, which store ``timestamp`` as an ISO string and whose schema varies by run."""

import functools

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillroom import schemas
from stillroom.core import storage
from stillroom.core.relational import with_columns, aggregate_by
from stillroom.core.runtime import get_parallelism, temporary_tables
from stillroom.operators.manifests import enforce_schema
from stillroom.plans.publish import dataset_path, read_version
from stillroom.sources.files import list_files
from stillroom.sources.parquet import empty_table, write_partitions

_HAS_OFFSET = r"timestamp RLIKE r':\d\d[.\d]*(Z|[+-]\d\d(:?\d\d)?)$'"


@temporary_tables()
def read_legacy_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Read a legacy dataset partitioned by ``run_id`` into the current schema. Timestamps without an offset are UTC.

    A single scan can't read a column that is an integer in some files and a double in others. Executors therefore
    read the Parquet footers first, and files are grouped by schema, with one scan per group.
    """
    folder = storage.qualify_path(spark, folder).rstrip("/")
    files = list_files(spark, folder).where(
        f"NOT substr(path, {len(folder) + 1}) RLIKE '/[._]'"
    )
    file_schemas = files.repartition(get_parallelism(spark)).withColumn(
        "layout", F.arrow_udf(_read_file_schemas, schemas.TEXT)("path")
    )
    dfs = [empty_table(spark, schemas.DATASET)]
    for _, paths in aggregate_by(
        file_schemas, ["layout"], "collect_list(path)"
    ).toLocalIterator():
        paths = [storage.escape_glob(path) for path in paths]
        schema = schemas.columns(
            spark.read.parquet(paths[0]).schema,
            run_id=schemas.TEXT,
            timestamp=schemas.TEXT,
        )
        df = enforce_schema(
            spark.read.schema(schema).option("basePath", folder).parquet(*paths),
            schemas.DATASET,
        )
        timestamp_expr = (
            f"try_cast(if({_HAS_OFFSET}, timestamp, timestamp || 'Z') AS timestamp)"
        )
        dfs.append(
            with_columns(df, versioned_at=timestamp_expr).select(schemas.DATASET.names)
        )
    return functools.reduce(DataFrame.union, dfs)


def import_legacy_dataset(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Deduplicate a legacy dataset, write it under ``root`` and return it. The source folder is not modified."""
    deduplicated = read_legacy_dataset(spark, folder).dropDuplicates(
        ["source_path", "versioned_at", "run_id"]
    )
    write_partitions(deduplicated, dataset_path(root))
    return read_version(spark, root)


def _read_file_schemas(paths: pa.Array) -> pa.Array:
    def read_schema(path: str) -> str:
        with storage.open_file(path) as file:
            return repr(
                [(field.name, str(field.type)) for field in pq.read_schema(file)]
            )

    return pa.array(map(read_schema, paths.to_pylist()), pa.string())
