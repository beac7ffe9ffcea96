"""Near-duplicate vector detection using range search in a robust-pruned graph built on overlapping shards.

1. Identical vectors are deduplicated into one *node*.
2. Each label is recursively partitioned by k-means into *cells* of bounded size. A node has one primary (``home``)
   cell and is replicated to cells whose boundary is nearby. Replication only goes from earlier to later cells, so
   any two nodes are compared in at most one cell.
3. A graph is built on each cell's primary nodes and nearest replicas, and each node's adjacency lists are merged.
4. Each primary node and replica runs a greedy search from the cell's medoid, followed by range expansion. Edges
   are verified in double precision. A task returns counts and a spanning forest, never the pairs.
5. Recall is audited against brute force. If it is too low, the search is retried with wider settings.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stillroom.core.relational import with_columns, skew_join, aggregate_by
from stillroom.core.runtime import save, materialize_result, ship_package
from stillroom.functions import sql
from stillroom.llm import proximity_graph
from stillroom.llm.arrays import (
    from_list_array,
    counts_to_offsets,
    parent_indices,
    smallest_reachable,
    to_list_array,
)
from stillroom.operators.components import connected_components

_MAX_CHILDREN = 256
_SAMPLES_PER_CHILD = 32
_AUDIT_VALUES = 1 << 20
_MAX_ATTEMPTS = 4
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class GraphSearch:
    """Graph search settings. Vectors are linked when their cosine similarity is at least ``threshold``.

    A cell has at most ``cell_size`` primary nodes, and its graph indexes up to ``guests`` replicas as well; the other
    replicas still query it. ``overlap`` is the maximum distance from a boundary at which a node is replicated, in
    standard deviations of the offset across that boundary for a pair at the threshold. Range expansion extends to
    ``expansion`` times the linking distance.
    """

    threshold: float = 0.98
    cell_size: int = 1024
    guests: int = 256
    overlap: float = 2.5
    degree: int = 24
    beam: int = 32
    alpha: float = 1.2
    expansion: float = 1.5
    audit_queries: int = 1000
    min_recall: float = 0.9

    @property
    def radius(self) -> float:
        return math.sqrt(2 - 2 * self.threshold)

    def widened(self) -> "GraphSearch":
        return replace(
            self,
            overlap=2 * self.overlap,
            beam=2 * self.beam,
            expansion=2 * self.expansion,
        )


@materialize_result
def group_similar_vectors(
    vectors: DataFrame, settings: GraphSearch = GraphSearch()
) -> DataFrame:
    """Cluster near-duplicate rows of (vec_id, embedding, label).

    Returns one row per input row: vec_id, n_links, component_id, kept and audited_recall.

    Only vectors with the same label and dimension are compared. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the vector with that id. A row
    has no links if its id or label is null, or if its vector is null, empty, zero or contains a null or non-finite
    value. A row with a null id has a null component and is kept. Duplicate rows are linked to each other like any
    identical vectors. Other columns are ignored.

    ``audited_recall`` is the fraction of true links found for a sample of at most ``audit_queries`` nodes.
    Raises ``RuntimeError`` if it stays below ``min_recall`` after retrying with wider settings.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "CAST(embedding AS array<double>) AS vector",
    )
    is_valid_vector = f"forall(vector, x -> {sql.is_finite('x')} IS TRUE) AND exists(vector, x -> x != 0)"
    rows = with_columns(rows, cell="md5(concat(size(vector), ':', label))")
    rows = with_columns(
        rows,
        node=f"if(vec_id IS NOT NULL AND {is_valid_vector}, unhex(md5(concat(cell, to_json(vector)))), NULL)",
    )
    rows = save(rows.drop("label"))
    agg_exprs = (
        "min(vec_id) AS vec_id",
        "count(*) AS copies",
        "first(vector) AS vector",
    )
    nodes = save(
        aggregate_by(rows.where("node IS NOT NULL"), ["node", "cell"], *agg_exprs)
    )

    exact_counts = save(_sample_exact_neighbor_counts(nodes, settings))
    for _ in range(_MAX_ATTEMPTS):
        search_results = save(_search_cells(_assign_cells(nodes, settings), settings))
        link_counts = save(
            aggregate_by(
                search_results,
                ["node"],
                "sum(linked_nodes) AS linked_nodes",
                "sum(linked_rows) AS linked_rows",
            )
        )
        recall_expr = (
            "try_divide(sum(least(coalesce(linked_nodes, 0), expected)), sum(expected))"
        )
        recall = (
            exact_counts.join(link_counts, "node", "left")
            .selectExpr(f"coalesce({recall_expr}, 1)")
            .first()[0]
        )
        if recall >= settings.min_recall:
            break
        settings = settings.widened()
    else:
        raise RuntimeError(f"The search found only {recall:.0%} of the audited links")

    roots = connected_components(
        search_results.selectExpr("vec_id AS a", "root AS b")
    ).selectExpr("node AS vec_id", "root")
    components = nodes.join(link_counts, "node", "left").join(roots, "vec_id", "left")
    components = components.selectExpr(
        "node",
        "copies - 1 + coalesce(linked_rows, 0) AS links",
        "coalesce(root, vec_id) AS root",
    )
    rows = with_columns(
        skew_join(rows.select("vec_id", "node"), components, ["node"], "vec_id"),
        root="coalesce(root, vec_id)",
    )
    return rows.selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "root AS component_id",
        "vec_id <=> root AS kept",
        f"{sql.double(recall)} AS audited_recall",
    )


def _assign_cells(nodes: DataFrame, settings: GraphSearch) -> DataFrame:
    """Return one row per node and cell. ``home`` marks the primary cell; ``gap`` is a replica's squared distance."""
    assignments = with_columns(nodes, home="true", gap="0D")
    leaf_assignments = []
    column_names = assignments.columns
    schema = assignments.schema.toNullable()

    def route_members(members: pa.Table, centroids: pa.Table) -> pa.Table:
        return _route_to_child_cells(members.select(column_names), centroids, settings)

    while True:
        cell_sizes = aggregate_by(
            assignments, ["cell"], "count_if(home) AS residents", "count(*) AS members"
        )
        oversized_cells = save(cell_sizes.where(f"residents > {settings.cell_size}"))
        if oversized_cells.isEmpty():
            return functools.reduce(
                DataFrame.unionByName, leaf_assignments, assignments
            )
        oversized_cells = with_columns(
            oversized_cells,
            children=f"least(ceil(2 * residents / {settings.cell_size}), {_MAX_CHILDREN})",
            slices=f"ceil(members / {2 * settings.cell_size})",
        )
        joined = skew_join(assignments, oversized_cells, ["cell"], "node")
        leaf_assignments.append(joined.where("children IS NULL").select(column_names))
        sample = joined.where(
            f"home AND pmod(xxhash64(node, cell), residents) < {_SAMPLES_PER_CHILD} * children"
        )
        centroids = sample.groupBy("cell").applyInArrow(
            _fit_centroids, "cell string, slices long, centres array<double>"
        )
        members = with_columns(
            joined.where("children IS NOT NULL"), slice="pmod(xxhash64(node), slices)"
        )
        assignments = save(
            _cogroup_by_slice(members, centroids).applyInArrow(route_members, schema)
        )


def _cogroup_by_slice(members: DataFrame, shared_rows: DataFrame):
    """Cogroup each slice of a cell's members with a copy of the cell's ``shared_rows``."""
    replicated = with_columns(
        save(shared_rows), slice="explode(sequence(0, slices - 1))"
    )
    return members.groupBy("cell", "slice").cogroup(replicated.groupBy("cell", "slice"))


def _fit_centroids(sample: pa.Table) -> pa.Table:
    points = _unit_vectors(sample.sort_by("node"))
    centroids = points[: sample["children"][0].as_py()].copy()
    for _ in range(8):
        membership = (
            _squared_distances(points, centroids).argmin(1)
            == np.arange(len(centroids))[:, None]
        )
        non_empty = membership.any(1)
        centroids[non_empty] = (
            membership[non_empty] @ points / membership[non_empty].sum(1, keepdims=True)
        )
    return sample.select(["cell", "slices"])[:1].append_column(
        "centres", pa.array([centroids.ravel()])
    )


def _route_to_child_cells(
    members: pa.Table, centroid_table: pa.Table, settings: GraphSearch
) -> pa.Table:
    """Assign each member to the nearest child cell and replicate it to others within the overlap."""
    if not len(members):
        return members
    points, row_indices = _unit_vectors(members), np.arange(len(members))
    centroids = from_list_array(centroid_table["centres"])[1].reshape(
        -1, points.shape[1]
    )
    excess_sq_dists = _squared_distances(points, centroids)
    excess_sq_dists -= excess_sq_dists.min(1, keepdims=True)
    # Scalar multiples of a vector are equidistant from identical centroids. Hash tie-breaking still splits the cell.
    tied = excess_sq_dists <= _TIE_TOLERANCE
    tie_breakers = np.array(
        [
            hash((int.from_bytes(node), len(centroid_table["cell"][0].as_py())))
            for node in members["node"].to_pylist()
        ]
    )
    nearest = (tied.cumsum(1) > (tie_breakers % tied.sum(1))[:, None]).argmax(1)
    centroid_sq_dists = np.maximum(
        _squared_distances(centroids, centroids), _TIE_TOLERANCE
    )[nearest]
    gaps = members["gap"].to_numpy()[:, None] + np.where(
        tied, 0, excess_sq_dists**2 / (4 * centroid_sq_dists)
    )
    is_primary = members["home"].to_numpy()
    is_assigned = gaps <= (settings.overlap * settings.radius) ** 2 / points.shape[1]
    is_assigned &= ~is_primary[:, None] | (np.arange(len(centroids)) > nearest[:, None])
    is_assigned[row_indices, nearest] = True
    row_indices, children = np.nonzero(is_assigned)
    child_ids = pa.array(
        [f"{centroid_table['cell'][0]}/{child}" for child in range(len(centroids))]
    )
    updated_columns = {
        "cell": child_ids.take(children),
        "home": is_primary[row_indices] & (children == nearest[row_indices]),
        "gap": gaps[is_assigned],
    }
    return pa.table(
        {
            name: (
                updated_columns[name]
                if name in updated_columns
                else members[name].take(row_indices)
            )
            for name in members.column_names
        }
    )


def _search_cells(assignments: DataFrame, settings: GraphSearch) -> DataFrame:
    """Search each cell and return, per task and linked node, its linked node and row counts and tree ``root`` id."""
    assignments = save(assignments)
    rank_expr = "row_number() OVER (PARTITION BY cell ORDER BY gap, node)"
    indexed_replicas = (
        with_columns(assignments.where("NOT home"), place=rank_expr)
        .where(f"place <= {settings.guests}")
        .drop("place")
    )
    shards = save(assignments.where("home").unionByName(indexed_replicas))

    def build_adjacency_lists(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        points = _unit_vectors(shard).astype(np.float32)
        node_ids = shard["node"].combine_chunks()
        graph = proximity_graph.build_graph(
            points, settings.degree, settings.beam, settings.alpha
        )
        is_edge = graph < len(points)
        return pa.table(
            {
                "node": node_ids,
                "neighbours": to_list_array(
                    counts_to_offsets(is_edge.sum(1)), node_ids.take(graph[is_edge])
                ),
            }
        )

    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(queries, shard.sort_by("node"), settings)

    adjacency_lists = shards.groupBy("cell").applyInArrow(
        build_adjacency_lists, "node binary, neighbours array<binary>"
    )
    merged_adjacency = aggregate_by(
        adjacency_lists,
        ["node"],
        "sort_array(array_distinct(flatten(collect_list(neighbours)))) AS neighbours",
    )
    # Primary nodes are queried in slice 0; replicas are hashed across as many additional slices as needed.
    slice_counts = save(
        aggregate_by(
            assignments,
            ["cell"],
            f"1 + ceil(count_if(NOT home) / {settings.cell_size}) AS slices",
        )
    )
    queries = with_columns(
        skew_join(assignments, slice_counts, ["cell"], "node"),
        slice="if(home, 0, 1 + pmod(xxhash64(node), slices - 1))",
    )
    graphs = shards.join(merged_adjacency, "node").join(slice_counts, "cell")
    result_schema = (
        "node binary, vec_id long, linked_nodes long, linked_rows long, root long"
    )
    return _cogroup_by_slice(queries, graphs).applyInArrow(search, result_schema)


def _search_shard(
    queries: pa.Table, shard: pa.Table, settings: GraphSearch
) -> pa.Table:
    nodes = pa.concat_tables(
        [table.select(["node", "vec_id", "copies"]) for table in (shard, queries)]
    )
    left, right = (
        _find_verified_edges(queries, shard, settings)
        if len(queries) and len(shard)
        else np.zeros((2, 0), int)
    )
    sources = np.concatenate([left, right])
    targets = np.concatenate([right, left])
    ids = nodes["vec_id"].to_numpy()
    linked_nodes = np.bincount(sources, minlength=len(nodes))
    roots = smallest_reachable(len(nodes), left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    linked_rows = np.bincount(
        sources, nodes["copies"].to_numpy()[targets], len(nodes)
    ).astype(np.int64)
    link_columns = {
        "linked_nodes": linked_nodes,
        "linked_rows": linked_rows,
        "root": min_ids[roots],
    }
    return pa.table({"node": nodes["node"], "vec_id": ids, **link_columns}).filter(
        linked_nodes > 0
    )


def _find_verified_edges(
    queries: pa.Table, shard: pa.Table, settings: GraphSearch
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct edges between queries and primary nodes, as row indices into ``shard`` followed by ``queries``."""
    points = _unit_vectors(shard)
    query_points = _unit_vectors(queries)
    shard_size = len(shard)
    node_ids = shard["node"].combine_chunks()
    adjacency_lists = shard["neighbours"].combine_chunks()
    targets = (
        pc.index_in(adjacency_lists.flatten(), node_ids)
        .fill_null(shard_size)
        .to_numpy()
    )
    sources = parent_indices(adjacency_lists.value_lengths().to_numpy())
    graph = proximity_graph.edges_to_adjacency(
        sources[targets < shard_size], targets[targets < shard_size], shard_size
    )

    points_f32 = points.astype(np.float32)
    query_points_f32 = query_points.astype(np.float32)
    self_indices = (
        pc.index_in(queries["node"], node_ids).fill_null(shard_size).to_numpy()
    )
    nearest = proximity_graph.greedy_search(
        points_f32,
        graph,
        proximity_graph.find_medoid(points_f32),
        query_points_f32,
        settings.beam,
    )
    max_sq_dist = (settings.expansion * settings.radius) ** 2 + 1e-5
    left, right = proximity_graph.expand_range(
        points_f32,
        graph,
        query_points_f32,
        np.column_stack([nearest, self_indices]),
        max_sq_dist,
    )

    is_verified = (
        proximity_graph.paired_dot_products(query_points, left, points, right)
        >= settings.threshold
    )
    is_verified &= shard["home"].to_numpy()[right] & (self_indices[left] != right)
    left = left[is_verified]
    right = right[is_verified]
    if not queries["home"][0].as_py():
        return shard_size + left, right
    adjacency_matrix = np.zeros((shard_size, shard_size), bool)
    adjacency_matrix[
        np.maximum(self_indices[left], right), np.minimum(self_indices[left], right)
    ] = True
    return np.nonzero(adjacency_matrix)


def _sample_exact_neighbor_counts(nodes: DataFrame, settings: GraphSearch) -> DataFrame:
    """Return exact neighbour counts (node, expected) for a sample, using blocked brute force within each label."""
    max_dim = nodes.selectExpr("max(size(vector))").first()[0] or 1
    nodes = nodes.select("node", "cell", "vector")
    sample = (
        nodes.orderBy("node")
        .limit(min(settings.audit_queries, _AUDIT_VALUES // max_dim + 1))
        .toArrow()
    )
    queries_by_cell = {
        cell.as_py(): sample.filter(pc.equal(sample["cell"], cell))
        for cell in sample["cell"].unique()
    }
    queries_by_cell = {
        cell: (rows["node"].to_pylist(), _unit_vectors(rows))
        for cell, rows in queries_by_cell.items()
    }

    def count_neighbors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for cell in queries_by_cell.keys() & set(
                batch["cell"].unique().to_pylist()
            ):
                points = _unit_vectors(batch.filter(pc.equal(batch["cell"], cell)))
                for block in np.array_split(
                    points, math.ceil(len(points) / settings.cell_size)
                ):
                    totals[cell] = totals.get(cell, 0) + (
                        queries_by_cell[cell][1] @ block.T >= settings.threshold
                    ).sum(1)
        for cell, counts in totals.items():
            yield pa.record_batch(
                {"node": queries_by_cell[cell][0], "near": counts}
            ).filter(counts > 0)

    return aggregate_by(
        nodes.mapInArrow(count_neighbors, "node binary, near long"),
        ["node"],
        "sum(near) - 1 AS expected",
    )


def _unit_vectors(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = from_list_array(table["vector"])[1].reshape(len(table), -1)
    # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * left).sum(1)[:, None] + (right * right).sum(1) - 2 * left @ right.T
