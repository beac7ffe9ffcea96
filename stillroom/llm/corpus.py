"""Corpus table schemas and DataFrame transformations shared by several operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillroom.core import storage
from stillroom.core.relational import with_columns, first_per_key, aggregate_by
from stillroom.core.runtime import save
from stillroom.schemas import INT, LONG, TEXT, VECTOR, columns

TABLE_SCHEMAS = {
    "documents": columns(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG),
    "labels": columns(doc_id=LONG, quality=INT, toxic=INT),
    "benchmark": columns(item_id=LONG, text=TEXT),
    "embeddings": columns(vec_id=LONG, embedding=VECTOR, label=INT),
}

# Join key for matching results back to their documents, since ``doc_id`` alone may be null or duplicated.
ROW_KEY = ["id_key", "content_key"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a ``TABLE_SCHEMAS`` table from ``<data_dir>/<name>.parquet``. Ids and labels keep their stored types."""
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def row_key_exprs(content_col: str = "text") -> list[str]:
    """Return SQL expressions for ``ROW_KEY``. The keys are never null and sort by ``doc_id`` with nulls last."""
    return [
        f"coalesce(bigint(doc_id), {2**63 - 1}L) AS id_key",
        f"xxhash64({content_col}) AS content_key",
    ]


def replicate_rows(
    docs: DataFrame, copy_counts: DataFrame, content_col: str = "text"
) -> DataFrame:
    """Repeat each row of ``docs`` according to ``copy_counts`` (``ROW_KEY``, copies), preserving all columns.

    ``docs`` is first deduplicated by key. Keys in ``copy_counts`` must be unique.
    """
    unique_docs = first_per_key(
        docs.selectExpr(*row_key_exprs(content_col), "struct(*) AS whole"),
        ", ".join(ROW_KEY),
        "id_key",
    )
    selected_docs = unique_docs.join(copy_counts.where("copies > 0"), ROW_KEY)
    return selected_docs.selectExpr("whole", "explode(sequence(1, copies))").select(
        "whole.*"
    )


def exclude_rows(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_keys`` on ``ROW_KEY``, preserving all columns of ``docs``."""
    return (
        docs.selectExpr(*row_key_exprs(), "struct(*) AS whole")
        .join(excluded_keys, ROW_KEY, "anti")
        .select("whole.*")
    )


def with_prefix_sum(
    df: DataFrame, value_expr: str, order: list[str], output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_expr`` by ``order`` (nulls last), avoiding a single-partition sort.

    Each range partition is summed independently. Only the per-partition totals are combined and broadcast.
    """
    partitioned = df.repartitionByRange(*(F.col(key).asc_nulls_last() for key in order))
    partitioned = save(with_columns(partitioned, _range="spark_partition_id()"))
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    partition_offsets = aggregate_by(
        partitioned, ["_range"], f"sum({value_expr}) AS _total"
    ).selectExpr(
        "_range",
        f"coalesce(sum(_total) OVER (ORDER BY _range {preceding_frame}), 0) AS _base",
    )
    window_spec = f"PARTITION BY _range ORDER BY {', '.join(f'{key} NULLS LAST' for key in order)} {preceding_frame}"
    prefix_sum_expr = f"_base + coalesce(sum({value_expr}) OVER ({window_spec}), 0)"
    return with_columns(
        partitioned.join(F.broadcast(partition_offsets), "_range"),
        **{output_col: prefix_sum_expr},
    ).drop("_range", "_base")
