"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

A source with a sampling rate of 1.3 contributes each document once, and a second time with probability 0.3.
Independent Bernoulli sampling would only meet the target in expectation. Instead, the *flight phase* moves the
inclusion probabilities to 0 or 1 along directions that preserve the expected word and document counts, without
biasing any document. It runs on blocks of bounded size, then repeats on the documents still undecided. The
*landing phase* resolves the last few documents of each source by exhaustive search over their subsets.
"""

import functools
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stillroom.core.relational import with_columns, skew_join, aggregate_by
from stillroom.core.runtime import save, materialize_result, ship_package
from stillroom.functions import sql
from stillroom.llm.arrays import mix64
from stillroom.llm.corpus import ROW_KEY, row_key_exprs, replicate_rows, with_prefix_sum

# The landing phase evaluates up to 2 ** MAX_LANDING_DOCUMENTS subsets.
MAX_LANDING_DOCUMENTS = 12

_CONTENT_COLUMNS = "text, source"
_WORD_COUNT_EXPR = (
    r"bigint(regexp_count(coalesce(text, ''), r'[^\x20\x09-\x0D]+')) AS size"
)
# Null-safe join key for the source column.
_SOURCE_KEY_EXPR = "coalesce(concat('=', source), '') AS source_key"
_ROUNDING_TOLERANCE = 1e-9


def cyclic_weights(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Return (source, weight) rows, assigning ``cycle`` round-robin to the sources in code point order, nulls last."""
    indexed_sources = with_prefix_sum(
        docs.select("source").distinct(), "1", ["source"], "number"
    )
    return indexed_sources.selectExpr(
        "source", f"{sql.integers(cycle)}[number % {len(cycle)}] AS weight"
    )


@materialize_result
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_documents: int = 2000,
) -> DataFrame:
    """Build a sampling plan with doc_id, source, size, source_size, target, copies and ``ROW_KEY`` per input row.

    Sizes are counts of words separated by ASCII whitespace. The budget, ``share`` of the total word count, is
    allocated to sources in proportion to ``weights`` (source, weight). Each target is capped at ``max_repeats`` times
    the source size, and the excess is redistributed to the other sources by weight. ``copies`` is the number of times
    a document is sampled: its source's sampling rate, rounded up or down.

    Null texts have size 0 and are sampled at their source's rate. A null source is treated as a source of its own.
    Sources with no positive weight or no words have a target of 0. Duplicate rows and rows with a null id are sampled
    individually. The result is deterministic for a given seed, regardless of partitioning. Other columns are ignored.
    """
    if block_documents < 4 * MAX_LANDING_DOCUMENTS:
        raise ValueError(
            f"A block needs room for at least {4 * MAX_LANDING_DOCUMENTS} documents"
        )
    doc_sizes = save(
        docs.selectExpr(
            "doc_id",
            "source",
            _WORD_COUNT_EXPR,
            _SOURCE_KEY_EXPR,
            *row_key_exprs(_CONTENT_COLUMNS),
        )
    )
    totals = aggregate_by(
        doc_sizes, ["source_key"], "sum(size) AS source_size", "count(*) AS documents"
    )
    source_weights = aggregate_by(
        weights.where("weight > 0"), [_SOURCE_KEY_EXPR], "sum(double(weight)) AS weight"
    )
    targets = _with_targets(
        save(totals.join(source_weights, "source_key", "left").fillna(0, "weight")),
        share,
        max_repeats,
    )
    plan = skew_join(
        doc_sizes,
        targets.select("source_key", "source_size", "target"),
        ["source_key"],
        "id_key, content_key",
    )
    plan = with_columns(
        plan,
        copies=f"least(coalesce(try_divide(target, source_size), 0), {max_repeats})",
        lot=f"xxhash64({seed}L, id_key, content_key)",
    )
    rounded = _round_copies(plan, block_documents)
    return rounded.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "int(copies) AS copies",
        *ROW_KEY,
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Resample ``docs`` according to ``plan_mix`` with the given options, preserving the original columns."""
    copy_counts = aggregate_by(
        plan_mix(docs, weights, **options), ROW_KEY, "sum(copies) AS copies"
    )
    return replicate_rows(docs, copy_counts, _CONTENT_COLUMNS)


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    ``level``, the words per unit of weight, is raised until the uncapped sources cover the remaining budget.
    """
    cap_expr = f"{max_repeats} * source_size"
    level = 0.0
    while True:
        is_capped = f"weight * {sql.double(level)} >= {cap_expr}"
        remaining_budget = f"{sql.double(share)} * sum(source_size) - sum(if({is_capped}, {cap_expr}, 0))"
        next_level = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(if({is_capped}, 0, weight)))"
        ).first()[0]
        if next_level is None or next_level <= level:
            return with_columns(
                sources,
                target=f"least(weight * {sql.double(level)}, double({cap_expr}))",
            )
        level = next_level


def _round_copies(plan: DataFrame, block_documents: int) -> DataFrame:
    """Round ``copies`` to integers. Each pass defers at most ``MAX_LANDING_DOCUMENTS`` rows per block to the next."""
    ship_package(plan.sparkSession)
    plan, rounded_parts = save(plan), []
    for iteration in itertools.count():
        rounded_parts.append(plan.where("copies = floor(copies)"))
        pending = plan.where("copies != floor(copies)")
        if pending.isEmpty():
            break
        block_counts = save(
            aggregate_by(
                pending, ["source_key"], f"ceil(count(*) / {block_documents}) AS blocks"
            )
        )
        # Salt duplicate rows with a sequence number so that they hash differently and spread across the blocks.
        numbered = (
            pending.groupBy(*plan.columns)
            .count()
            .selectExpr("*", "explode(sequence(1, count)) AS number")
        )
        salted = with_columns(numbered, lot=f"xxhash64(lot, number, {iteration})").drop(
            "count", "number"
        )
        salted = with_columns(
            skew_join(salted, block_counts, ["source_key"], "lot", counted=pending),
            block="pmod(lot, blocks)",
        )
        plan = save(
            salted.groupBy("source_key", "block")
            .applyInArrow(_round_block, salted.schema)
            .select(plan.columns)
        )
    return functools.reduce(DataFrame.unionByName, rounded_parts)


def _round_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("lot")
    probs, base_copies = np.modf(block["copies"].to_numpy())
    sizes = block["size"].to_numpy().astype(float)
    seed = np.bitwise_xor.reduce(mix64(block["lot"].to_numpy().view(np.uint64)))
    probs = run_flight_phase(probs, sizes, np.random.default_rng(seed))
    if block["blocks"][0].as_py() == 1:
        probs = run_landing_phase(probs, sizes)
    return block.set_column(
        block.column_names.index("copies"),
        block.field("copies"),
        pa.array(base_copies + probs),
    )


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round inclusion probabilities to 0 or 1 until at most ``MAX_LANDING_DOCUMENTS`` remain fractional.

    Their sum and their size-weighted sum are preserved. For three documents, the null space of these two constraints
    is spanned by the cross product of (1, 1, 1) and the sizes. Many disjoint triples are updated at once. Each steps
    forwards or backwards until one probability reaches 0 or 1, with the sign drawn so that every probability keeps
    its expected value.
    """
    probs = probs.copy()
    while (
        excess := len(pending := _fractional_indices(probs)) - MAX_LANDING_DOCUMENTS
    ) > 0:
        triples = rng.permutation(pending)[
            : 3 * min(len(pending) // 3, excess)
        ].reshape(-1, 3)
        current = probs[triples]
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(1)] = (1, -1, 0)
        with np.errstate(divide="ignore"):
            pos_step = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(1)
            neg_step = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(1)
        step = np.where(
            rng.random(len(triples)) * (pos_step + neg_step) < neg_step,
            pos_step,
            -neg_step,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - updated.round()) < _ROUNDING_TOLERANCE,
            updated.round(),
            updated,
        )
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining fractional probabilities by selecting the lowest-cost subset.

    The cost is the squared error in word count, plus a smaller penalty for the error in document count.
    """
    pending = _fractional_indices(probs)
    subsets = np.arange(2 ** len(pending))[:, None] >> np.arange(len(pending)) & 1
    deviations = subsets - probs[pending]
    costs = (
        deviations @ sizes[pending] / max(sizes.mean(), 1)
    ) ** 2 + 0.001 * deviations.sum(1) ** 2
    rounded = probs.copy()
    rounded[pending] = subsets[costs.argmin()]
    return rounded


def _fractional_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))
