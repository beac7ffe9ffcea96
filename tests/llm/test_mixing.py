import math
import random
from collections import Counter

import numpy as np
import pytest

from stillroom.llm import mixing, queries
from tests.helpers import collect_by_key, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    collect_row_counts,
    documents,
)


def expected_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source, share in shares.items() if share > 3 * sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.uniform(0.05, 0.95, 60)
    sizes = np.append(rng.integers(0, 900, 40), [7] * 20).astype(float)
    samples = np.array(
        [mixing.run_flight_phase(probabilities, sizes, rng) for _ in range(600)]
    )
    np.testing.assert_allclose(samples @ sizes, probabilities @ sizes)
    np.testing.assert_allclose(samples.sum(1), probabilities.sum())
    np.testing.assert_allclose(samples.mean(0), probabilities, atol=0.08)
    assert (samples % 1 != 0).sum(1).max() <= mixing.MAX_LANDING_DOCUMENTS


def test_landing_phase_selects_subset_closest_to_target():
    selection = mixing.run_landing_phase(
        np.array([1, 0.5, 0.5, 0.5, 0.5, 0]), np.array([9.0, 10, 20, 30, 60, 9])
    )
    assert selection.tolist() in ([1, 1, 1, 1, 0, 0], [1, 0, 0, 0, 1, 0])


def test_skewed_corpus_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["hot"] * 900 + ["", "É", "a", None] * 100 + ["tiny"] * 3
    rows = [(i, "w " * rng.randint(1, 200), source) for i, source in enumerate(sources)]
    rows += [
        *[rows[0]] * 200,
        (5000, None, "wordless"),
        *((None, text, "a") for text in EDGE_CASE_TEXTS),
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    weights_df = mixing.cyclic_weights(documents(spark, rows))
    plan, repartitioned_plan = (
        mixing.plan_mix(
            documents(spark, rows, num_partitions), weights_df, block_documents=100
        )
        for num_partitions in (2, 5)
    )
    assert collect_row_counts(plan) == collect_row_counts(repartitioned_plan)
    assert collect_row_counts(plan, "doc_id", "size") == Counter(
        (doc_id, len(split_on_whitespace(text))) for doc_id, text, _ in rows
    )
    plan, targets = plan.collect(), expected_targets(sizes)
    assert targets["tiny"] == 3 * sizes["tiny"] and targets["wordless"] == 0
    for source, target in targets.items():
        source_rows, sampling_rate = [
            row for row in plan if row.source == source
        ], target / max(sizes[source], 1)
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert sum(row.copies * row["size"] for row in source_rows) == pytest.approx(
            target, abs=10
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            sampling_rate * len(source_rows), abs=2.5
        )


def test_mixing_upsamples_and_drops_whole_rows(spark):
    docs_df = documents(
        spark, [(1, "a b", "up"), (1, "a b", "up"), (2, "c d e f", "unweighted")]
    )
    mixed_df = mixing.mix_sources(
        docs_df, spark.createDataFrame([("up", 1.0)], "source string, weight double")
    )
    assert mixed_df.columns == docs_df.columns and collect_row_counts(
        mixed_df, "doc_id", "copies"
    ) == {(1, "mine"): 4}


def test_source_mix_query_meets_targets_within_tolerance(spark, tables):
    plan = collect_by_key(queries.source_mix(spark, tables), "doc_id")
    sizes = Counter()
    sampled_sizes = Counter()
    for row in read_table_rows(tables, "documents"):
        sizes[row["source"]] += len(split_on_whitespace(row["text"]))
        sampled_sizes[row["source"]] += plan[row["doc_id"]]["taken"]
    assert dict(sampled_sizes) == pytest.approx(expected_targets(sizes), rel=0.01)
