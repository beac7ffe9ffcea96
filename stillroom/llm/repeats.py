"""Exact substring deduplication with sharded suffix arrays (Lee et al., 2022).

A suffix array only finds duplicates within its own shard, so text is partitioned by content:

1. Every window has an *anchor* (minimizer), the minimum hash of its 32-byte substrings. Equal windows have equal
   anchors. Consecutive windows with the same anchor form a *piece*.
2. A piece whose anchor occurs once in the corpus contains no duplicates. The other pieces are extracted,
   deduplicated to their earliest occurrence, and sharded by anchor. To limit skew, the pieces of a hot anchor are
   first split into individual windows, which are sharded by their own hash.
3. Within each shard, induced sorting and the permuted LCP array (``SuffixArrays.java``) find the first occurrence
   of every window.
4. All remaining windows of those pieces are duplicates. Only first occurrences are shuffled back, so a passage
   with millions of copies is never collected in one place.

Hashes only determine where bytes are compared. A collision adds work but cannot change the result.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from stillroom.core.jvm import JavaFunctions
from stillroom.core.relational import (
    with_columns,
    first_per_key,
    skew_join,
    aggregate_by,
)
from stillroom.core.runtime import (
    save,
    materialize_result,
    get_parallelism,
    get_tuning_value,
)
from stillroom.llm import text
from stillroom.llm.arrays import (
    from_list_array,
    parent_indices,
    run_start_mask,
    mix64,
    to_list_array,
    to_binary_array,
)
from stillroom.llm.corpus import ROW_KEY, row_key_exprs
from stillroom.schemas import BINARY, BOOLEAN, INT, LONG, columns

ANCHOR_BYTES = 32
# Maximum windows per piece. This bounds piece size even in long runs of a single character.
PIECE_WINDOWS = 256

_FIRST_WINDOWS_UDF = "stillroom_first_windows"
_SUFFIX_ARRAYS = JavaFunctions(
    __package__,
    "SuffixArrays.java",
    {_FIRST_WINDOWS_UDF: ("stillroom.SuffixArrays", ArrayType(INT))},
)
_OCCURRENCE_ORDER = "id_key, content_key, start"
_ANCHORS_SCHEMA = columns(
    anchors=ArrayType(columns(anchor=LONG, start=INT, end=INT, recurs=BOOLEAN))
)
_PIECES_SCHEMA = columns(
    id_key=LONG, content_key=LONG, start=INT, anchor=LONG, piece=BINARY
)
_RESULT_SCHEMA = columns(
    doc_id=LONG,
    n_bytes=LONG,
    spans=ArrayType(columns(start=LONG, end=LONG)),
    kept=BINARY,
)


def deduplicate_substrings(
    docs: DataFrame,
    window: int = 100,
    shard_bytes: int = 1 << 20,
    pieces_per_anchor: int = 2000,
) -> DataFrame:
    """Remove repeated substrings from ``docs``, keeping the first occurrence.

    Returns one row per input row: doc_id, n_bytes, the removed ``spans`` (start, end) and the ``kept`` bytes.

    A byte is removed if it is part of a ``window``-byte substring that also starts earlier in the input, either in
    a document with a smaller id or earlier in the same text. Span boundaries may split a multi-byte character.
    Null text is treated as empty. Null ids sort last, and different texts with the same id are ordered by hash.
    Rows with the same id and text count as one document and get the same result. Other columns are ignored.
    ``shard_bytes`` and ``pieces_per_anchor`` limit shard size and do not affect the result.
    """
    if window < ANCHOR_BYTES:
        raise ValueError(f"A window has at least {ANCHOR_BYTES} bytes")
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text", *row_key_exprs()
    )
    with_repeats = texts.join(
        _find_repeated_windows(texts, window, shard_bytes, pieces_per_anchor),
        ROW_KEY,
        "left",
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _remove_repeated_spans(batch, window) for batch in _split_batches(batches)
        )

    return with_repeats.select("doc_id", "text", "starts", "ends").mapInArrow(
        remove_spans, _RESULT_SCHEMA
    )


@materialize_result
def _find_repeated_windows(
    texts: DataFrame, window: int, shard_bytes: int, pieces_per_anchor: int
) -> DataFrame:
    """Return the sorted ``starts`` and ``ends`` of each document's repeated window ranges. Ranges may be empty."""
    candidates = _find_shared_anchors(texts, window)
    pieces = save(
        first_per_key(
            _extract_pieces(texts, candidates, window),
            "anchor, piece",
            _OCCURRENCE_ORDER,
        )
    )
    total_bytes = pieces.selectExpr("sum(length(piece))").first()[0] or 1
    first_seen = _find_first_occurrences(
        _split_hot_anchors(pieces, window, pieces_per_anchor),
        window,
        total_bytes,
        shard_bytes,
    )
    # First occurrences fall within the candidate ranges, so each one ends a repeated range and starts another.
    bounds = candidates.drop("anchor").unionByName(
        first_seen.selectExpr(*ROW_KEY, "end AS start", "start AS end")
    )
    return aggregate_by(
        bounds,
        ROW_KEY,
        "sort_array(collect_list(start)) AS starts",
        "sort_array(collect_list(end)) AS ends",
    )


@materialize_result
def _find_shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return ``ROW_KEY``, anchor and window range (start, end) for each piece whose anchor occurs more than once."""
    with_anchors = text.map_text_batches(
        texts, lambda batch: [_compute_anchors(batch, window)], _ANCHORS_SCHEMA
    )
    anchors = save(with_anchors.selectExpr(*ROW_KEY, "inline(anchors)"))
    shared = aggregate_by(
        anchors, ["anchor"], "count(*) + count_if(recurs) AS occurrences"
    ).where("occurrences > 1")
    candidates = skew_join(
        anchors, save(shared.select("anchor")), ["anchor"], "id_key, start", "inner"
    )
    return candidates.drop("recurs").distinct()


def _compute_anchors(texts: text.Texts, window: int) -> pa.Array:
    """Return each text's pieces. ``recurs`` flags an anchor that repeats within its piece, as in periodic text."""
    hashes, min_hashes = _hashes_and_minima(texts.data, window)
    text_starts = texts.offsets[:-1]
    ends = np.maximum(texts.offsets[1:] - window, texts.offsets[:-1])
    is_boundary = np.zeros(len(texts.content), bool)
    is_boundary[: len(min_hashes)] = run_start_mask(min_hashes)
    is_boundary[text_starts] = is_boundary[ends] = True
    bounds = np.flatnonzero(is_boundary)
    for oversized_idx in np.flatnonzero(np.diff(bounds) > PIECE_WINDOWS):
        is_boundary[
            bounds[oversized_idx] : bounds[oversized_idx + 1] : PIECE_WINDOWS
        ] = True
    bounds = np.flatnonzero(is_boundary)
    rows = np.searchsorted(text_starts, bounds, "right") - 1
    valid_indices = np.flatnonzero(bounds < ends[rows])
    base = text_starts[rows[valid_indices]]
    starts = bounds[valid_indices]
    ends = bounds[valid_indices + 1]
    # If an anchor slides out of the window before its piece ends, it must occur at least twice in that piece.
    exit_positions = np.flatnonzero(hashes[: len(min_hashes)] == min_hashes)
    recurs = np.searchsorted(exit_positions, ends - 1) > np.searchsorted(
        exit_positions, starts
    )
    fields = {
        "anchor": min_hashes[starts].view(np.int64),
        "start": starts - base,
        "end": ends - base,
        "recurs": recurs,
    }
    return to_list_array(
        np.searchsorted(starts, texts.offsets),
        pa.record_batch(fields).to_struct_array(),
    )


def _hashes_and_minima(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute the hash of ``ANCHOR_BYTES`` bytes at each position and the sliding-window minimum, by span doubling."""
    hashes, span = mix64(text.sliding_uint64(data)), 8
    while span < ANCHOR_BYTES:
        hashes = hashes[:-span] * (0x9E3779B97F4A7C15 + span) + hashes[span:]
        span = 2 * span
    min_hashes = hashes
    while span < window:
        step = min(span - ANCHOR_BYTES + 1, window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return hashes, min_hashes


def _extract_pieces(texts: DataFrame, candidates: DataFrame, window: int) -> DataFrame:
    ranges_by_doc = aggregate_by(
        candidates, ROW_KEY, "collect_list(struct(start, end, anchor)) AS wanted"
    )

    def slice_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            text_batch, rows = text.Texts.of(batch["text"]), parent_indices(
                batch["wanted"].value_lengths().to_numpy()
            )
            starts, ends, anchors = (
                field.to_numpy() for field in batch["wanted"].flatten().flatten()
            )
            pieces = to_binary_array(
                text_batch.data,
                text_batch.offsets[rows] + starts,
                ends - starts + window - 1,
            )
            yield pa.record_batch(
                [*(batch[key].take(rows) for key in ROW_KEY), starts, anchors, pieces],
                _PIECES_SCHEMA.names,
            )

    # Materialize the few texts that have pieces to release the full-corpus shuffle before the pieces are shuffled.
    return save(texts.drop("doc_id").join(ranges_by_doc, ROW_KEY)).mapInArrow(
        slice_pieces, _PIECES_SCHEMA
    )


def _split_hot_anchors(
    pieces: DataFrame, window: int, pieces_per_anchor: int
) -> DataFrame:
    """Reduce skew by replacing a hot anchor's pieces with their distinct windows, each anchored by its own hash."""
    hot_anchors = save(
        aggregate_by(
            pieces, ["anchor"], f"count(*) > {pieces_per_anchor} AS crowded"
        ).where("crowded")
    )
    flagged = skew_join(pieces, hot_anchors, ["anchor"], "id_key, start")
    windows = flagged.where("crowded").selectExpr(
        "*", f"explode(sequence(0, length(piece) - {window})) AS shift"
    )
    windows = with_columns(
        windows, start="start + shift", piece=f"substring(piece, shift + 1, {window})"
    )
    windows = first_per_key(
        with_columns(windows, anchor="xxhash64(piece)").select(_PIECES_SCHEMA.names),
        "anchor, piece",
        _OCCURRENCE_ORDER,
    )
    return flagged.where("crowded IS NULL").select(_PIECES_SCHEMA.names).union(windows)


def _find_first_occurrences(
    pieces: DataFrame, window: int, total_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return ``ROW_KEY``, start and end for each range of windows that are first occurrences."""
    spark = pieces.sparkSession
    _SUFFIX_ARRAYS.register(spark)
    num_partitions = max(
        get_parallelism(spark), total_bytes // get_tuning_value(spark, "bytesPerTask")
    )
    with_shard = with_columns(
        pieces, shard=f"pmod(xxhash64(anchor), {math.ceil(total_bytes / shard_bytes)})"
    )
    sorted_pieces_expr = (
        f"sort_array(collect_list(struct({_OCCURRENCE_ORDER}, piece))) AS pieces"
    )
    shards = aggregate_by(
        with_shard.repartition(num_partitions, "shard"), ["shard"], sorted_pieces_expr
    )
    triples = shards.selectExpr(
        "pieces",
        f"explode(array({_FIRST_WINDOWS_UDF}(pieces.piece, {window}))) AS runs",
    )
    piece = "pieces[runs[i]]"
    run_expr = f"struct({piece}.id_key, {piece}.content_key, {piece}.start + runs[i + 1], {piece}.start + runs[i + 2])"
    return triples.selectExpr(
        f"inline(transform(sequence(0, size(runs) - 1, 3), i -> {run_expr}))"
    ).toDF(*ROW_KEY, "start", "end")


def _remove_repeated_spans(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    texts = text.Texts.of(batch["text"])
    (offsets, starts), (_, ends) = from_list_array(batch["starts"]), from_list_array(
        batch["ends"]
    )
    bases = texts.offsets[parent_indices(np.diff(offsets))]
    non_empty = starts < ends
    starts = (bases + starts)[non_empty]
    ends = (bases + ends + window - 1)[non_empty]
    # The newline after each text is never removed, so spans from different texts are never merged.
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.concatenate([starts[:1], starts[gaps + 1]])
    ends = np.concatenate([ends[gaps], ends[-1:]])
    offsets = np.searchsorted(starts, texts.offsets)
    deduped = []
    for row in range(len(texts)):
        row_spans = slice(offsets[row], offsets[row + 1])
        retained_ranges = zip(
            [texts.offsets[row], *ends[row_spans]],
            [*starts[row_spans], texts.offsets[row + 1] - 1],
        )
        deduped.append(
            b"".join(texts.content[start:end] for start, end in retained_ranges)
        )
    bases = texts.offsets[parent_indices(np.diff(offsets))]
    spans = to_list_array(
        offsets,
        pa.StructArray.from_arrays([starts - bases, ends - bases], ["start", "end"]),
    )
    return pa.record_batch(
        [batch["doc_id"], np.diff(texts.offsets) - 1, spans, pa.array(deduped)],
        _RESULT_SCHEMA.names,
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[start:end]
        for batch in batches
        for start, end in text.batch_bounds(batch["text"])
    )
