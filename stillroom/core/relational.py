"""Aggregation and join helpers that handle data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillroom.core.runtime import is_small, get_tuning_value

# A key outside the top MAX_HOT_KEYS holds at most about 1/MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 1000
MAX_SLICES = 10_000

# Maximum Bloom filter size in 64-bit words. The false positive rate is about 1% at ten million keys.
BLOOM_FILTER_WORDS = 1 << 21


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, given as SQL expressions."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group and aggregate, with keys and aggregates given as SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, aggregates))


def first_per_key(df: DataFrame, keys: str, order: str) -> DataFrame:
    """Keep the first row for each key according to ``order``.

    Spark applies the limit in every map task before the shuffle, so a hot key shuffles only one row per task.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS _place"
    )
    return df.selectExpr("*", row_number_expr).where("_place = 1").drop("_place")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join to a lookup table of any size, salting hot keys to spread them across tasks.

    Rows with a hot key are salted by hashing the ``salt_by`` columns, and the matching ``lookup_df`` rows are
    replicated for each salt value. Other keys are not replicated. Detecting hot keys takes an extra pass: if
    ``df`` is expensive, materialize it first or pass a cheaper DataFrame with similar keys as ``counted``.
    """
    keys = list(keys)
    salt_count = (
        None
        if is_small(df)
        else _salt_count_expr(df if counted is None else counted, keys)
    )
    if salt_count is None:
        return df.join(lookup_df, keys, how)
    # The salt is never null. coalesce marks it non-nullable so the optimizer won't push a null check down to the scan.
    salted_df = with_columns(
        df, _slice=f"coalesce(pmod(hash({salt_by}), {salt_count}), 0)"
    )
    replicated_df = with_columns(
        lookup_df, _slice=f"explode(sequence(0, {salt_count} - 1))"
    )
    return salted_df.join(replicated_df, [*keys, "_slice"], how).drop("_slice")


def skew_join_where(
    df: DataFrame, condition: str, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Apply a left ``skew_join`` to rows matching ``condition``. Other rows are kept with null lookup columns."""
    keyed_df = with_columns(df, _key=f"if({condition}, {key}, NULL)")
    return skew_join(
        keyed_df, lookup_df.withColumnRenamed(key, "_key"), ["_key"], salt_by
    ).drop("_key")


def broadcast_or_skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join to a lookup table that is expected to be small, such as one row per run.

    The optimizer may not know its size, so the row count is checked here. If it fits, it is broadcast to avoid
    shuffling ``df``. Otherwise this falls back to ``skew_join``.
    """
    if is_small(df):
        return df.join(lookup_df, list(keys), how)
    max_rows = get_tuning_value(df.sparkSession, "broadcastRows")
    arrow_table = lookup_df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return skew_join(df, lookup_df, keys, salt_by, how)
    return df.join(
        F.broadcast(df.sparkSession.createDataFrame(arrow_table, lookup_df.schema)),
        list(keys),
        how,
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Filter ``df`` to rows whose key may be in ``keys_df``, without shuffling ``df``.

    Builds a blocked Bloom filter (Putze et al., 2007) and broadcasts it as at most ``num_words`` rows regardless
    of the key count. More keys raise the false positive rate, but there are no false negatives.
    """
    word_index = f"pmod(xxhash64({key}), {num_words})"
    bit_mask = " | ".join(
        f"shiftleft(1L, hash({key}) >> {shift})" for shift in (0, 6, 12)
    )
    bloom_df = aggregate_by(
        keys_df, [f"{word_index} AS _word"], f"bit_or({bit_mask}) AS _bits"
    )
    return df.join(
        F.broadcast(bloom_df),
        F.expr(f"_word = {word_index} AND (_bits | {bit_mask}) = _bits"),
        "semi",
    )


def _salt_count_expr(df: DataFrame, keys: list[str]) -> str | None:
    """Return a SQL expression for the number of salt values for a row's key, or ``None`` if there are no hot keys.

    A frequent-items sketch detects hot keys in one pass without shuffling them. Null is treated as a regular
    key. Both sides use the same expression, so a bad estimate affects partition balance but not correctness.
    """
    key_hash = f"xxhash64({', '.join(f'string({key})' for key in keys)})"
    top_keys = df.selectExpr(
        f"approx_top_k({key_hash}, {MAX_HOT_KEYS}, {8 * MAX_HOT_KEYS})"
    ).collect()[0][0]
    rows_per_salt = get_tuning_value(df.sparkSession, "rowsPerSlice")
    salt_counts = {
        f"{key}L": min(math.ceil(count / rows_per_salt), MAX_SLICES)
        for key, count in top_keys
        if count > rows_per_salt
    }
    entries = ", ".join(
        f"{key}, {salt_count}" for key, salt_count in salt_counts.items()
    )
    return (
        f"if({key_hash} IN ({', '.join(salt_counts)}), map({entries})[{key_hash}], 1)"
        if salt_counts
        else None
    )
