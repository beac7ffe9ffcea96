"""Executor-side text processing: batching texts as bytes, splitting words, and hashing words and shingles."""

import itertools
import string
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stillroom.core.runtime import ship_package
from stillroom.llm.arrays import counts_to_offsets, parent_indices, concat_ranges, mix64

# Target batch size, chosen so that intermediate arrays fit in the CPU cache.
BATCH_BYTES = 512 << 10

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _build_translation_table(is_separator: Callable[[int], bool]) -> bytes:
    return bytes(_SPACE if is_separator(byte) else byte for byte in range(256)).lower()


# Byte translation tables for the two word-splitting modes. Both lowercase A-Z and map separators to spaces.
WHITESPACE_TABLE = _build_translation_table(lambda byte: chr(byte) in string.whitespace)
PUNCTUATION_TABLE = _build_translation_table(
    lambda byte: byte < 128 and not chr(byte).isalnum()
)


@dataclass(frozen=True)
class Texts:
    """A batch of newline-terminated UTF-8 texts. Text ``i`` starts at ``offsets[i]``. Nulls are treated as empty."""

    content: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        parts = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        return cls(
            b"\n".join([*parts, b""]),
            counts_to_offsets([len(part) + 1 for part in parts]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.content, np.uint8)

    def strings(self) -> list[str]:
        """Decode the texts, replacing invalid UTF-8 with U+FFFD."""
        bounds = itertools.pairwise(self.offsets.tolist())
        return [
            self.content[start : end - 1].decode(errors="replace")
            for start, end in bounds
        ]

    def words(self, translation_table: bytes) -> "Words":
        data = np.frombuffer(self.content.translate(translation_table), np.uint8)
        boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        return Words(data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Word spans in a batch. Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` starts at word ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)

    def joined(self, start: int, end: int) -> bytes:
        """Join the words in ``[start, end)`` with single spaces. The range must not be empty."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[end - 1]].tobytes().split()
        )


def batch_bounds(texts: pa.Array, size: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Return (start, end) row ranges that split a column into batches of about ``size`` bytes and up to 4,096 rows."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    batch_ids = counts_to_offsets(np.maximum(lengths, size // 4096))[:-1] // size
    return itertools.pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(texts)]
    )


def iter_batches(texts: pa.Array, size: int = BATCH_BYTES) -> Iterator[Texts]:
    """Iterate over a text column in batches. A text is never split across batches."""
    return (Texts.of(texts[start:end]) for start, end in batch_bounds(texts, size))


def map_text_batches(
    docs: DataFrame, batch_fn: Callable[[Texts], Sequence], result_schema: StructType
) -> DataFrame:
    """Add the columns that ``batch_fn`` computes from ``text``, replacing any of the same name. Does not shuffle."""
    ship_package(docs.sparkSession)
    fields = list(to_arrow_type(result_schema))

    def to_array(values, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def to_struct_array(outputs: Sequence) -> pa.StructArray:
        arrays = [
            to_array(values, field.type)
            for values, field in zip(outputs, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @F.arrow_udf(result_schema)
    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct_array(batch_fn(batch)) for batch in iter_batches(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it again for a filter on its result.
    batch_udf = process_texts.asNondeterministic()
    temp_col = f"_{uuid.uuid4().hex}"
    result_cols = {field.name: F.col(temp_col)[field.name] for field in fields}
    return (
        docs.withColumn(temp_col, batch_udf(F.col("text").cast("string")))
        .withColumns(result_cols)
        .drop(temp_col)
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of the data."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice's full contents, eight bytes at a time."""
    chunks = sliding_uint64(data)
    lengths = ends - starts
    hashes = (
        mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    if len(long_slices := np.flatnonzero(lengths > 8)):
        counts = (lengths[long_slices] - 1) // 8
        slice_ids = long_slices[parent_indices(counts)]
        offsets = 8 * concat_ranges(1, counts)
        parts = (
            chunks[starts[slice_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[slice_ids] - offsets, 8)]
        )
        parts = mix64(mix64(parts) + offsets.astype(np.uint64))
        hashes[long_slices] += np.add.reduceat(parts, counts_to_offsets(counts)[:-1])
    return hashes


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word shingle starting at each word. Callers must drop shingles that overrun their text."""
    hashes = word_hashes.copy()
    for step in range(1, min(width, len(hashes))):
        hashes *= _HASH_MULTIPLIER
        hashes[:-step] += word_hashes[step:]
    return mix64(hashes)
