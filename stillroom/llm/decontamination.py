"""Benchmark contamination detection using a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is a set of short shingles. A document that contains the window has all of them, so
with shingles ordered by ascending corpus frequency, the prefix that must match is just the rarest one. That shingle
is the only join key between documents and windows. Its position determines where the window would start. Length and
position filters prune windows that don't fit there, and the remaining candidates are verified word for word.

The benchmark is never collected or broadcast, so it can be any size. Tasks receive only a bounded-size bitmap, which
lets them avoid shuffling shingles that can't match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from stillroom.core.relational import (
    with_columns,
    first_per_key,
    skew_join,
    aggregate_by,
)
from stillroom.core.runtime import save, materialize_result
from stillroom.llm import text
from stillroom.llm.arrays import to_list_array
from stillroom.llm.corpus import ROW_KEY, row_key_exprs, exclude_rows
from stillroom.schemas import BINARY, INT, LONG, columns

SHINGLE_WORDS = 4

# The bitmap grows with the benchmark, up to 32 MiB.
_BITS_PER_SHINGLE = 2048
_MAX_FILTER_BITS = 1 << 28
_WINDOWS_SCHEMA = columns(
    windows=ArrayType(columns(words=BINARY, size=INT, shingles=ArrayType(LONG)))
)
_PROBES_SCHEMA = columns(
    n_words=LONG,
    probes=ArrayType(columns(shingle=LONG, place=LONG, lead=LONG, context=BINARY)),
)


@materialize_result
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, percent: int = 5
) -> DataFrame:
    """Return each document's benchmark overlap: doc_id, n_words, n_hit, items, spans, contaminated and ``ROW_KEY``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of a ``benchmark`` row (item_id, text), or all words of a shorter one.
    ``spans`` (first, end) are the maximal runs of words covered by matching windows, ``n_hit`` counts those
    words, and ``items`` lists the windows' item ids as sorted strings. A document is contaminated if it has
    matches and they cover at least ``percent`` percent of its words.

    Null texts have no words. Items with a null id match but aren't listed, and duplicate items count once. Null
    and duplicate document ids are allowed: each row is evaluated on its own text. Other columns are ignored.
    """
    windowed_items = text.map_text_batches(
        benchmark.select("item_id", "text"),
        lambda items: [_extract_windows(items, window_words)],
        _WINDOWS_SCHEMA,
    )
    windows = save(
        windowed_items.selectExpr("string(item_id) AS item", "inline(windows)")
    )
    texts = docs.select("doc_id", "text")
    prefixes = save(
        _select_rarest_shingles(windows.drop("item").dropDuplicates(["words"]), texts)
    )

    shingle_filter = _ShingleFilter(prefixes)
    doc_probes = text.map_text_batches(
        texts.selectExpr("*", *row_key_exprs()),
        lambda batch: shingle_filter.probe(batch, window_words),
        _PROBES_SCHEMA,
    )
    doc_probes = save(doc_probes.drop("text"))
    matches = save(
        _find_occurrences(
            doc_probes.selectExpr(*ROW_KEY, "n_words", "inline(probes)"), prefixes
        )
    )

    window_sources = windows.select("words", "item").distinct()
    matched_items = skew_join(
        matches.select(*ROW_KEY, "words").distinct(),
        window_sources,
        ["words"],
        "id_key, content_key",
        counted=matches,
    )
    matched_items = aggregate_by(
        matched_items, ROW_KEY, "sort_array(collect_set(item)) AS items"
    )
    result = (
        doc_probes.drop("probes")
        .join(_merge_hit_spans(matches), ROW_KEY, "left")
        .join(matched_items, ROW_KEY, "left")
    )
    result = with_columns(
        result,
        n_hit="coalesce(n_hit, 0)",
        items="coalesce(items, array())",
        spans="coalesce(spans, array())",
    )
    contaminated_expr = (
        f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words AS contaminated"
    )
    return result.selectExpr(
        "doc_id", "n_words", "n_hit", "items", "spans", contaminated_expr, *ROW_KEY
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, percent: int = 5
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated, preserving the input columns."""
    contamination = find_contamination(docs, benchmark, window_words, percent)
    return exclude_rows(
        docs, save(contamination.where("contaminated").select(*ROW_KEY).distinct())
    )


def _extract_windows(items: text.Texts, window_words: int) -> list[list[tuple]]:
    words = items.words(text.PUNCTUATION_TABLE)
    hashes = words.hashes()

    def iter_item_windows(offset: int, num_words: int) -> Iterator[tuple]:
        size = min(num_words, window_words)
        width = min(size, SHINGLE_WORDS)
        shingles = (
            text.shingle_hashes(hashes[offset : offset + num_words], width)
            .view(np.int64)
            .tolist()
        )
        for start in range(num_words - size + 1 if num_words else 0):
            yield words.joined(offset + start, offset + start + size), size, shingles[
                start : start + size - width + 1
            ]

    return [
        list(iter_item_windows(offset, num_words))
        for offset, num_words in zip(words.offsets.tolist(), words.counts.tolist())
    ]


def _select_rarest_shingles(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Select each window's least frequent shingle in ``docs``, dropping windows with a shingle that never occurs."""
    shingles = save(
        windows.selectExpr("words", "size", "posexplode(shingles) AS (offset, shingle)")
    )
    partial_counts = docs.select("text").mapInArrow(
        _ShingleFilter(shingles).count, "shingle long, occurrences long"
    )
    counts = save(
        aggregate_by(partial_counts, ["shingle"], "sum(occurrences) AS occurrences")
    )
    rarest = first_per_key(
        skew_join(shingles, counts, ["shingle"], "words"),
        "words",
        "occurrences, shingle, offset",
    )
    return rarest.where("occurrences IS NOT NULL").drop("occurrences")


def _find_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return verified window matches: ``ROW_KEY``, words and the half-open word index range [first, end)."""
    candidates = with_columns(
        skew_join(probes, prefixes, ["shingle"], "id_key, place", "inner"),
        first="place - offset",
    )
    in_bounds = "first >= 0 AND first + size <= n_words"
    candidate_text = "array_join(slice(split(string(context), ' '), int(lead - offset + 1), size), ' ')"
    return candidates.where(
        f"if({in_bounds}, {candidate_text} = string(words), false)"
    ).selectExpr(*ROW_KEY, "words", "first", "first + size AS end")


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches by finding gaps in separately sorted starts and ends."""
    intervals = matches.select(*ROW_KEY, "first", "end").distinct()
    intervals = aggregate_by(
        intervals,
        ROW_KEY,
        "sort_array(collect_list(first)) AS a",
        "sort_array(collect_list(end)) AS b",
    )
    starts = "filter(a, (x, i) -> coalesce(x > get(b, i - 1), true))"
    ends = "filter(b, (x, i) -> coalesce(x < get(a, i + 1), true))"
    spans = intervals.selectExpr(
        *ROW_KEY,
        f"zip_with({starts}, {ends}, (x, y) -> struct(x AS first, y AS end)) AS spans",
    )
    return with_columns(
        spans,
        n_hit="aggregate(spans, 0L, (total, span) -> total + span.end - span.first)",
    )


class _ShingleFilter:
    """A bitmap membership filter for the given windows' shingles. The subsequent join removes false positives."""

    def __init__(self, windows: DataFrame):
        self._size = min(
            _BITS_PER_SHINGLE << windows.count().bit_length(), _MAX_FILTER_BITS
        )
        bits = windows.selectExpr(
            f"pmod(shingle, {self._size}) AS bit",
            f"least(size, {SHINGLE_WORDS}) AS width",
        )
        agg_exprs = (
            "bit_or(shiftleft(1L, int(bit % 64))) AS bits",
            "bit_or(shiftleft(1, width)) AS widths",
        )
        blocks = aggregate_by(bits, ["bit DIV 64 AS cell"], *agg_exprs).toArrow()
        width_mask = np.bitwise_or.reduce(blocks["widths"].to_numpy())
        self._widths = [
            width for width in range(1, SHINGLE_WORDS + 1) if width_mask >> width & 1
        ]
        self._bitmap = np.zeros(self._size // 64, np.int64)
        self._bitmap[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield per-batch occurrence counts for the shingles that pass the filter."""
        for batch in batches:
            shingles = [
                self._passing(texts.words(text.PUNCTUATION_TABLE))[0]
                for texts in text.iter_batches(batch["text"])
            ]
            yield pa.record_batch(
                list(np.unique_counts(np.concatenate(shingles))),
                names=["shingle", "occurrences"],
            )

    def probe(
        self, texts: text.Texts, window_words: int
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each text's word count and candidate shingles, with enough context to verify any enclosing window."""
        words = texts.words(text.PUNCTUATION_TABLE)
        shingles, positions, text_indices = self._passing(words)
        starts = np.maximum(positions - window_words + 1, words.offsets[text_indices])
        ends = np.minimum(positions + window_words, words.offsets[text_indices + 1])
        contexts = pa.array(
            [words.joined(start, end) for start, end in zip(starts, ends)], pa.binary()
        )
        probes = pa.StructArray.from_arrays(
            [
                shingles,
                positions - words.offsets[text_indices],
                positions - starts,
                contexts,
            ],
            ["shingle", "place", "lead", "context"],
        )
        return words.counts, to_list_array(
            np.searchsorted(positions, words.offsets), probes
        )

    def _passing(self, words: text.Words) -> np.ndarray:
        """Return shingles that pass the filter as three rows: hashes, start word indices (ascending), text indices."""
        hashes = words.hashes()
        candidates = [np.zeros((3, 0), np.int64)]
        for width in self._widths:
            shingles = text.shingle_hashes(hashes, width).view(np.int64)
            positions = np.flatnonzero(
                self._bitmap[(shingles & (self._size - 1)) >> 6] >> (shingles & 63) & 1
            )
            text_indices = np.searchsorted(words.offsets, positions, "right") - 1
            candidates.append(
                np.array([shingles[positions], positions, text_indices])[
                    :, positions + width <= words.offsets[text_indices + 1]
                ]
            )
        candidates = np.hstack(candidates)
        return np.ascontiguousarray(
            candidates[:, np.argsort(candidates[1], kind="stable")]
        )
