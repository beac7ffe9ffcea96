"""Parallel reads and writes of entropy-coded token id files.

An output directory contains shard files and ``manifest``, a Parquet table listing each shard and its starting token
offset. The manifest is written last as a commit marker: without it the output is incomplete, and files that it
doesn't list are ignored.

Shard layout (all numbers are little-endian):

    preamble     "SRTOKEN1", symbol, document and block counts (int64), CRC-32 of the index (uint32)
    index        rANS frequency of each symbol (uint32), shared by all blocks
                 per document: doc_id (int64), doc_id null flag (uint8), token count (int64)
                 per block, a checkpoint: first document, document count, offset after the index, byte size (int64),
                 CRC-32 of the encoded bytes and CRC-32 of the decoded ids (uint32)
    blocks       whole documents, encoded as described in ``rans``; each block can be decoded independently
"""

import itertools
import logging
import math
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillroom.core import storage
from stillroom.core.runtime import (
    estimate_input_bytes,
    save,
    ship_package,
    get_parallelism,
    temporary_tables,
    get_tuning_value,
)
from stillroom.llm import text
from stillroom.llm.arrays import counts_to_offsets, run_start_mask
from stillroom.llm.corpus import with_prefix_sum
from stillroom.llm.rans import FrequencyTable
from stillroom.llm.tokenization import TokenEncoder
from stillroom.schemas import BINARY, LONG, TEXT, columns

MANIFEST_SCHEMA = columns(
    file=TEXT, n_documents=LONG, n_tokens=LONG, n_blocks=LONG, n_bytes=LONG, start=LONG
)
TOKENS_SCHEMA = columns(doc_id=LONG, start=LONG, n_tokens=LONG, ids=BINARY)

_MAGIC = b"SRTOKEN1"
_PREAMBLE = struct.Struct("<8s3qI")
_FREQUENCY_DTYPE = np.dtype("<u4")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<i8")])
_CHECKPOINT_DTYPE = np.dtype(
    [
        ("first", "<i8"),
        ("documents", "<i8"),
        ("offset", "<i8"),
        ("bytes", "<i8"),
        ("crc", "<u4"),
        ("ids_crc", "<u4"),
    ]
)
_ENCODE_BATCH_BYTES = 2 << 20
_BLOCKS_PER_TASK = 16


def write_token_files(
    docs: DataFrame,
    directory: str,
    encoder: TokenEncoder,
    shard_tokens: int = 1 << 24,
    block_tokens: int = 1 << 20,
) -> DataFrame:
    """Tokenize each full text, append the end id, write the tokens in ``doc_id`` order, and return the manifest.

    Null text is treated as empty and produces only the end id. Every row is written, including duplicates. Null ids
    sort last, and texts with the same id are ordered by hash. Empty input produces an empty manifest. Other columns
    are ignored. Raises ``FileExistsError`` if ``directory`` already has a manifest. File names include a content
    hash, so task retries are safe.
    """
    spark = docs.sparkSession
    ship_package(spark)
    directory = storage.qualify_path(spark, directory)
    if storage.exists(storage.join(directory, "manifest")):
        raise FileExistsError(f"{directory} already holds token files")
    num_partitions = max(
        get_parallelism(spark),
        math.ceil(
            estimate_input_bytes(docs, unknown=0)
            / get_tuning_value(spark, "bytesPerTask")
        ),
    )
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_idx, (documents, ids) in enumerate(
            _coalesce_chunks(_encode_batches(batches, encoder), shard_tokens)
        ):
            content, num_blocks = _serialize_shard(documents, ids, block_tokens)
            filename = f"tokens-{partition_id:08d}-{shard_idx:06d}-{xxhash.xxh3_64_hexdigest(content)}.rans"
            storage.write_file(storage.join(directory, filename), content)
            yield pa.record_batch(
                [
                    [filename],
                    [len(documents)],
                    [len(ids)],
                    [num_blocks],
                    [len(content)],
                ],
                MANIFEST_SCHEMA.names[:-1],
            )

    with temporary_tables():
        shards = save(
            texts.repartitionByRange(num_partitions, *order)
            .sortWithinPartitions(*order)
            .mapInArrow(write_shards, MANIFEST_SCHEMA[:-1])
        )
        with_prefix_sum(shards, "n_tokens", ["file"], "start").write.parquet(
            storage.join(directory, "manifest")
        )
    logging.getLogger(__name__).info("Wrote token files to %s", directory)
    return read_manifest(spark, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read the manifest, one row per shard. Sorting by file name puts the shards in token order."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(
        storage.escape_glob(storage.join(directory, "manifest"))
    )


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per document: doc_id, start (global token offset), n_tokens, and ids as little-endian uint32.

    Blocks are distributed across tasks regardless of source file. A checksum mismatch raises an error naming the file.
    """
    ship_package(spark)
    directory = storage.qualify_path(spark, directory)
    blocks = read_manifest(spark, directory).selectExpr(
        "file", "start", "explode(sequence(0, n_blocks - 1)) AS block"
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, blocks.count() // _BLOCKS_PER_TASK
    )

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_rows = (row for batch in batches for row in batch.to_pylist())
        for filename, rows in itertools.groupby(block_rows, lambda row: row["file"]):
            reader = ShardReader(storage.join(directory, filename))
            yield from (
                _to_record_batch(*reader.read_block(row["block"]), row["start"])
                for row in rows
            )

    return (
        blocks.repartition(num_partitions)
        .sortWithinPartitions("file", "block")
        .mapInArrow(read_blocks, TOKENS_SCHEMA)
    )


class ShardReader:
    """Random-access reader for a shard file. Loads and validates the index up front and reads blocks on demand."""

    def __init__(self, path: str):
        self._path = path
        magic, *counts, crc = _PREAMBLE.unpack(
            storage.read_range(path, 0, _PREAMBLE.size).ljust(_PREAMBLE.size)
        )
        self._check(magic == _MAGIC, "preamble")
        dtypes = (_FREQUENCY_DTYPE, _DOCUMENT_DTYPE, _CHECKPOINT_DTYPE)
        bounds = [
            0,
            *itertools.accumulate(
                count * dtype.itemsize for count, dtype in zip(counts, dtypes)
            ),
        ]
        index = storage.read_range(path, _PREAMBLE.size, bounds[-1])
        self._check(zlib.crc32(index) == crc, "index")
        sections = (
            np.frombuffer(index, dtype, count, offset)
            for dtype, count, offset in zip(dtypes, counts, bounds)
        )
        frequencies, self.documents, self.checkpoints = sections
        self._table = FrequencyTable(frequencies.astype(np.int64))
        self._blocks_at = _PREAMBLE.size + len(index)

    def read_block(self, block_idx: int) -> tuple[np.ndarray, int, np.ndarray]:
        """Return a block's document metadata, its token offset within the shard, and its token ids."""
        first_doc, num_docs, offset, size, crc, ids_crc = self.checkpoints[
            block_idx
        ].item()
        block = storage.read_range(self._path, self._blocks_at + offset, size)
        self._check(zlib.crc32(block) == crc, f"block {block_idx}")
        documents = self.documents[first_doc : first_doc + num_docs]
        ids = self._table.decode(block, int(documents["n_tokens"].sum()))
        self._check(zlib.crc32(ids) == ids_crc, f"block {block_idx}")
        return documents, int(self.documents["n_tokens"][:first_doc].sum()), ids

    def _check(self, is_valid: bool, section: str) -> None:
        if not is_valid:
            raise ValueError(f"Damaged {section} in {self._path}")


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: TokenEncoder
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start, end in text.batch_bounds(batch["text"], _ENCODE_BATCH_BYTES):
            doc_ids = batch["doc_id"][start:end]
            documents = np.zeros(end - start, _DOCUMENT_DTYPE)
            documents["doc_id"], documents["unnamed"] = np.asarray(
                doc_ids.fill_null(0)
            ), np.asarray(doc_ids.is_null())
            documents["n_tokens"], ids = encoder.encode(
                text.Texts.of(batch["text"][start:end])
            )
            yield documents, ids


def _coalesce_chunks(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]], min_tokens: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate consecutive chunks into shards of at least ``min_tokens`` tokens. The last may be smaller."""
    buffer, num_tokens = [], 0
    for documents, ids in chunks:
        buffer.append((documents, ids))
        num_tokens += len(ids)
        if num_tokens >= min_tokens:
            shard = tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
            num_tokens = 0
            yield shard
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _serialize_shard(
    documents: np.ndarray, ids: np.ndarray, block_tokens: int
) -> tuple[bytes, int]:
    """Return the serialized shard and its block count."""
    offsets = counts_to_offsets(documents["n_tokens"])
    first_docs = np.flatnonzero(run_start_mask(offsets[:-1] // block_tokens))
    chunks = np.split(ids.astype("<u4", copy=False), offsets[first_docs[1:]])
    num_symbols = int(ids.max()) + 1
    table = FrequencyTable.of(
        sum(np.bincount(chunk, minlength=num_symbols) for chunk in chunks)
    )
    blocks = [table.encode(chunk) for chunk in chunks]
    checkpoints = np.zeros(len(blocks), _CHECKPOINT_DTYPE)
    checkpoints["first"], checkpoints["documents"] = first_docs, np.diff(
        first_docs, append=len(documents)
    )
    checkpoints["bytes"] = [len(block) for block in blocks]
    checkpoints["offset"] = counts_to_offsets(checkpoints["bytes"])[:-1]
    checkpoints["crc"], checkpoints["ids_crc"] = list(map(zlib.crc32, blocks)), list(
        map(zlib.crc32, chunks)
    )
    index = (
        table.frequencies.astype(_FREQUENCY_DTYPE).tobytes()
        + documents.tobytes()
        + checkpoints.tobytes()
    )
    preamble = _PREAMBLE.pack(
        _MAGIC, num_symbols, len(documents), len(blocks), zlib.crc32(index)
    )
    return b"".join([preamble, index, *blocks]), len(blocks)


def _to_record_batch(
    documents: np.ndarray, block_start: int, ids: np.ndarray, shard_start: int
) -> pa.RecordBatch:
    offsets = counts_to_offsets(documents["n_tokens"])
    packed_ids = pa.Array.from_buffers(
        pa.large_binary(),
        len(documents),
        [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)],
    )
    doc_ids = pa.array(documents["doc_id"].copy(), mask=documents["unnamed"].copy())
    arrays = [
        doc_ids,
        shard_start + block_start + offsets[:-1],
        np.diff(offsets),
        packed_ids.cast(pa.binary()),
    ]
    return pa.record_batch(arrays, TOKENS_SCHEMA.names)
