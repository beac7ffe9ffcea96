"""Near-duplicate detection using MinHash (Broder, 1997) with LSH banding.

1. Compute a signature for each text: the minima of many universal hash functions over its shingles. Deduplicate
   texts with identical shingle sets.
2. Bucket together sets whose signatures match in a band. A bucket's *hub* is the member with the most collisions
   across all bands, which in a group of edited copies is the one closest to the original.
3. Compare each member with its hubs only. This resolves a group of near-duplicates of any size in linear time.
4. Members that don't match their hub may still match each other, or a member linked to the hub. Prune them with an
   exact similarity bound and compare the rest in tiles of bounded size, each of which returns a spanning forest.
5. Compute the connected components of the resulting edges with the large-star/small-star algorithm.

Each comparison filters on the signatures first, then verifies the match on the full sets of 64-bit shingle hashes.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillroom.core.relational import (
    with_columns,
    first_per_key,
    skew_join,
    aggregate_by,
)
from stillroom.core.runtime import save, materialize_result
from stillroom.llm import text
from stillroom.llm.arrays import counts_to_offsets, concat_ranges, run_start_mask, mix64
from stillroom.llm.corpus import ROW_KEY, row_key_exprs, replicate_rows
from stillroom.operators.components import connected_components
from stillroom.schemas import BINARY, BOOLEAN, LONG, columns

_SKETCH_SCHEMA = columns(n_shingles=LONG, digest=BINARY, signature=BINARY)
_SKETCH_WITH_SHINGLES_SCHEMA = columns(_SKETCH_SCHEMA, shingles=BINARY)


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash and LSH parameters.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. With the defaults, a pair exactly at the threshold shares no bucket with probability 0.000005.
    ``block_shingles`` is the target number of shingles on each side of a tile and does not affect the result.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    block_shingles: int = 200_000

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching signature values: five standard deviations below the mean at the threshold."""
        threshold = self.percent / 100
        return math.floor(
            self.hashes * threshold
            - 5 * math.sqrt(self.hashes * threshold * (1 - threshold))
        )

    def shingle_sets(self, texts: text.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as (offsets, values) arrays."""
        words = texts.words(text.WHITESPACE_TABLE)
        word_hashes = words.hashes()
        text_starts = words.offsets[:-1]
        hashes = text.shingle_hashes(word_hashes, self.shingle_words)
        for short_row in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            first, end = words.offsets[short_row : short_row + 2]
            hashes[first] = text.shingle_hashes(word_hashes[first:end], end - first)[0]
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        offsets = counts_to_offsets(counts)
        values = hashes[concat_ranges(text_starts, counts)]
        for start, end in itertools.pairwise(offsets.tolist()):
            values[start:end].sort()
        distinct_mask = run_start_mask(values)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return counts_to_offsets(distinct_mask)[offsets], values[distinct_mask]

    def signatures(self, offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures with multiply-add-shift hashing (Dietzfelbinger, 1996). Empty sets get zeros."""
        factors, addends = mix64(
            np.arange(1, 2 * self.hashes + 1, dtype=np.uint64)
        ).reshape(2, -1)
        non_empty = np.flatnonzero(np.diff(offsets))
        minima = np.zeros((self.hashes, len(offsets) - 1), np.uint64)
        hashed = np.empty_like(values)
        for row, factor, addend in zip(minima, factors | 1, addends):
            np.multiply(values, factor, out=hashed)
            hashed += addend
            row[non_empty] = np.minimum.reduceat(hashed, offsets[non_empty])
        return (minima.T >> 32).astype(np.int32)

    def sketch_and_set(self, texts: text.Texts) -> tuple:
        offsets, values = self.shingle_sets(texts)
        sets = [
            values[start:end].tobytes()
            for start, end in itertools.pairwise(offsets.tolist())
        ]
        signatures = [
            signature.tobytes() for signature in self.signatures(offsets, values)
        ]
        return (
            np.diff(offsets),
            list(map(xxhash.xxh3_128_digest, sets)),
            signatures,
            sets,
        )

    def sketch(self, texts: text.Texts) -> tuple:
        return self.sketch_and_set(texts)[:-1]

    def are_linked(
        self,
        signature: bytes,
        shingles: bytes,
        other_signature: bytes,
        other_shingles: bytes,
    ) -> bool:
        num_matches = np.count_nonzero(
            np.frombuffer(signature, np.int32)
            == np.frombuffer(other_signature, np.int32)
        )
        if num_matches < self.least_agreement:
            return False
        merged = np.sort(np.frombuffer(shingles + other_shingles, np.uint64))
        union_size = np.count_nonzero(run_start_mask(merged))
        return bool(100 * (len(merged) - union_size) >= self.percent * union_size)


@materialize_result
def group_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Group near-duplicates, returning doc_id, n_shingles, component_id, kept and ``ROW_KEY`` for each input row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document with that id.
    Texts are split into words on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle forms a single
    shingle. Texts that are null or have no words are never linked. Rows with a null id are also never linked; they
    get a null component and are kept. Rows that share an id are each compared using their own text. Other columns
    are ignored.
    """
    texts = docs.select("doc_id", "text")
    sketches = save(
        text.map_text_batches(
            texts.selectExpr("*", *row_key_exprs()), settings.sketch, _SKETCH_SCHEMA
        ).drop("text")
    )
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").select(
        "digest", "doc_id", "signature"
    )
    unique_sketches = save(first_per_key(valid_sketches, "digest", "doc_id"))

    candidates = save(_find_lsh_candidates(unique_sketches, settings))
    # Candidates, shared buckets and pairs grow with the corpus, so hint sort-merge joins to prevent broadcasting them.
    candidate_docs = texts.join(candidates.hint("merge"), "doc_id", "semi")
    candidate_docs = text.map_text_batches(
        candidate_docs, settings.sketch_and_set, _SKETCH_WITH_SHINGLES_SCHEMA
    )
    sets = save(first_per_key(candidate_docs.drop("text"), "digest", "doc_id"))
    hub_pairs = save(_compare_with_hubs(candidates, sets, settings))
    hub_edges = hub_pairs.where("linked").selectExpr("doc_id AS a", "hub_id AS b")
    edges = hub_edges.unionByName(
        _compare_in_tiles(
            _find_unresolved_members(hub_pairs, sets, settings), sets, settings
        )
    )

    roots = connected_components(edges).selectExpr("node AS doc_id", "root")
    groups = unique_sketches.join(roots, "doc_id", "left").selectExpr(
        "digest", "coalesce(root, doc_id) AS root"
    )
    result = skew_join(sketches.drop("signature"), groups, ["digest"], "doc_id")
    result = with_columns(
        result, component_id="if(doc_id IS NULL, NULL, coalesce(root, doc_id))"
    )
    return result.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
        *ROW_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows kept by ``group_near_duplicates`` with their original columns. Duplicate rows appear once."""
    representatives = group_near_duplicates(docs, settings).where("kept")
    return replicate_rows(
        docs, representatives.selectExpr(*ROW_KEY, "1 AS copies").distinct()
    )


def _find_lsh_candidates(
    unique_sketches: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the sets that share an LSH bucket, with their shared ``buckets`` and total bucket size (``reach``)."""
    width = 4 * settings.band_rows
    bands = ", ".join(
        f"xxhash64({i}, substr(signature, {i}, {width}))"
        for i in range(1, 4 * settings.hashes, width)
    )
    entries = unique_sketches.selectExpr(
        "digest", "doc_id", f"explode(array({bands})) AS bucket"
    )
    shared_buckets = save(
        aggregate_by(entries, ["bucket"], "count(*) AS members").where("members > 1")
    )
    members = skew_join(
        entries, shared_buckets.hint("merge"), ["bucket"], "digest", "inner"
    )
    return aggregate_by(
        members,
        ["digest", "doc_id"],
        "collect_list(bucket) AS buckets",
        "sum(members) AS reach",
    )


def _compare_with_hubs(
    candidates: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compare each set with the hubs of its buckets, returning one row per (set, hub) pair with a ``linked`` flag.

    ``team`` is a provisional cluster id: the id of the linked hub with the highest ``reach``, or the set's own id if
    there is none. Sets with the same ``team`` are connected.
    """
    members = candidates.selectExpr("digest", "reach", "explode(buckets) AS bucket")
    hubs = save(aggregate_by(members, ["bucket"], "max(struct(reach, digest)) AS best"))
    pairs = skew_join(members, hubs, ["bucket"], "digest", "inner").where(
        "digest != best.digest"
    )
    pairs = save(
        pairs.selectExpr(
            "digest", "best.digest AS hub", "best.reach AS hub_reach"
        ).distinct()
    )
    hub_sets = sets.selectExpr(
        "digest AS hub",
        "doc_id AS hub_id",
        "signature AS hub_signature",
        "shingles AS hub_set",
    )
    joined = skew_join(
        pairs.hint("merge").join(sets, "digest"),
        hub_sets,
        ["hub"],
        "digest",
        "inner",
        counted=pairs,
    )

    @F.arrow_udf(BOOLEAN)
    def are_linked(*arrays: pa.Array) -> pa.Array:
        values = ((value.as_py() for value in array) for array in arrays)
        return pa.array(map(settings.are_linked, *values), pa.bool_())

    is_linked = are_linked("signature", "shingles", "hub_signature", "hub_set").alias(
        "linked"
    )
    hub_pairs = joined.select(
        "hub", "hub_id", "hub_reach", "digest", "doc_id", "n_shingles", is_linked
    )
    best_hub_expr = (
        "max(if(linked, struct(hub_reach, hub_id), NULL)) OVER (PARTITION BY digest)"
    )
    return with_columns(
        hub_pairs, team=f"coalesce(({best_hub_expr}).hub_id, doc_id)"
    ).drop("hub_reach")


def _find_unresolved_members(
    hub_pairs: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the members that could still match a member of another cluster.

    Only shingles that occur in multiple clusters (``team``) can contribute to a cross-cluster match, so members with
    too few of them are pruned. This removes the many documents that share a bucket only because of boilerplate.
    """
    members = save(_filter_to_unresolved_hubs(hub_pairs))
    occurrences = sets.join(
        members.select("digest", "team").distinct().hint("merge"), "digest"
    )
    shingle = F.explode(F.arrow_udf(_unpack_shingles, "array<long>")("shingles")).alias(
        "shingle"
    )
    occurrences = save(occurrences.select("digest", "team", shingle))
    shared_shingles = aggregate_by(
        occurrences, ["shingle"], "min(team) != max(team) AS crosses"
    ).where("crosses")
    shared_occurrences = skew_join(
        occurrences, save(shared_shingles), ["shingle"], "digest", "inner"
    )
    overlaps = members.join(
        aggregate_by(shared_occurrences, ["digest"], "count(*) AS shared"), "digest"
    )
    candidates = overlaps.where(
        f"100 * shared >= {settings.percent} * (n_shingles + greatest(smallest - shared, 0))"
    )
    return save(candidates.select("hub", "digest", "team", "n_shingles", "linked"))


def _unpack_shingles(sets: pa.Array) -> pa.Array:
    return pa.array(
        [np.frombuffer(shingles.as_py(), np.int64) for shingles in sets],
        pa.list_(pa.int64()),
    )


def _filter_to_unresolved_hubs(members: DataFrame) -> DataFrame:
    """Keep members of hubs with multiple clusters and an unlinked member, adding the minimum set size per hub."""
    unresolved_expr = "min(team) != max(team) AND NOT bool_and(linked) AS open"
    hubs = aggregate_by(
        members, ["hub"], unresolved_expr, "min(n_shingles) AS smallest"
    ).where("open")
    return skew_join(members, save(hubs.drop("open")), ["hub"], "digest", "inner")


def _compare_in_tiles(
    members: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return edges (a, b) between similar members of each hub.

    Members are hash-partitioned into blocks, with unlinked members in the first blocks. A tile pairs a block of
    unlinked members with itself or any later block, so two members linked to the hub are never compared.
    """
    blocks_expr = f"ceil(sum(if({{}}, n_shingles + {settings.hashes}, 0)) / {settings.block_shingles})"
    block_counts = aggregate_by(
        members,
        ["hub"],
        f"{blocks_expr.format('NOT linked')} AS far",
        f"{blocks_expr.format('linked')} AS near",
    )
    assigned = skew_join(
        members, block_counts.where("far > 0"), ["hub"], "digest", "inner"
    )
    assigned = with_columns(
        assigned,
        block="if(linked, far + pmod(xxhash64(digest), near), pmod(xxhash64(digest), far))",
    )
    assigned = with_columns(
        assigned.join(sets, "digest"),
        partner="explode(sequence(0, if(linked, far, far + near) - 1))",
    )
    tiles = assigned.selectExpr(
        "hub",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        *("block", "doc_id", "team", "signature", "shingles"),
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        # Sort so that a retried task picks the same spanning forest, since output from both attempts may be used.
        return _find_spanning_edges(
            tile.sort_by([("doc_id", "ascending"), ("signature", "ascending")]),
            settings,
        )

    return tiles.groupBy("hub", "low", "high").applyInArrow(
        compare_tile, "a long, b long"
    )


def _find_spanning_edges(tile: pa.Table, settings: MinHashSettings) -> pa.Table:
    """Return a spanning forest of the tile's similarity graph, skipping pairs that are already connected."""
    ids, blocks, clusters = (
        tile[name].to_numpy().copy() for name in ("doc_id", "block", "team")
    )
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.int32
    ).reshape(len(ids), -1)
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    sizes, (vocabulary, codes) = np.array(list(map(len, sets))), np.unique_inverse(
        np.concatenate(sets)
    )
    offsets = counts_to_offsets(sizes)
    high_members = np.flatnonzero(blocks == tile["high"][0].as_py())
    edges = []
    for member in np.flatnonzero(blocks == tile["low"][0].as_py()):
        high_members = high_members[high_members != member]
        candidates = high_members[clusters[high_members] != clusters[member]]
        candidates = candidates[
            (signatures[candidates] == signatures[member]).sum(1)
            >= settings.least_agreement
        ]
        if not len(candidates):
            continue
        shingle_mask = np.zeros(len(vocabulary), np.int8)
        shingle_mask[codes[offsets[member] : offsets[member + 1]]] = 1
        hits = shingle_mask[
            codes[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        overlaps = np.add.reduceat(
            hits, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * overlaps
            >= settings.percent * (sizes[member] + sizes[candidates] - overlaps)
        ]
        matched_clusters, first_indices = np.unique(
            clusters[matches], return_index=True
        )
        edges.extend(
            (ids[member], other_id) for other_id in ids[matches[first_indices]]
        )
        clusters[np.isin(clusters, matched_clusters)] = clusters[member]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])
