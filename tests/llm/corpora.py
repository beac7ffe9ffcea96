"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00",
    "ÉCOLE École école 漢字 😀 İ",
    "a\n\n\nb\n",
    "z" * 30_000,
]

# Column names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "SPANS",
    "kept",
    "whole",
    "id_key",
    "content_key",
    "size",
    "copies",
    "digest",
    "_place",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def split_on_punctuation(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(2, 11)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for i, word in zip(
        rng.sample(range(len(tokens)), num_edits), words(rng, num_edits)
    ):
        tokens[i] = word
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) tuples, adding ``CONFLICTING_COLUMNS``."""
    rows = [(*row, None)[:3] for row in rows]
    column_types = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    columns |= {
        name: pa.array(["mine"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row, optionally selecting ``columns`` first."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def find_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, computed by merging sets."""
    components = {node: {node} for node in node_ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
