import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from stillroom.llm import quality, queries
from stillroom.llm.text import Texts
from tests.helpers import collect_by_key, get_executed_plan, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    random_text,
    words,
)


def random_sentence(draw: random.Random) -> str:
    return random_text(draw, draw.randint(8, 30)).capitalize() + "."


def random_low_quality_text(draw: random.Random) -> str:
    # Synthetic text, deliberately corrupted for these tests.
    return draw.choice(
        [
            " ".join(word.upper() + "$$$" for word in words(draw, 15)),
            " ".join(words(draw, 1) * 20),
        ]
    )


@pytest.fixture(scope="module")
def model() -> quality.QualityModel:
    rng = random.Random(0)
    labels = [rng.randint(0, 1) for _ in range(200)]
    texts = [
        "\n".join(
            (random_low_quality_text, random_sentence)[label](rng)
            for _ in range(rng.randint(1, 5))
        )
        for label in labels
    ]
    return quality.fit_crf(pa.array(texts), np.array(labels))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 9, 10, 14, 23])
    transitions = rng.normal(size=(2, 2))
    emissions = 3 * rng.normal(size=offsets[-1])
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for start, end in itertools.pairwise(offsets):
        paths = np.array(list(itertools.product((0, 1), repeat=end - start)))
        weights = np.exp(
            paths @ emissions[start:end]
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        marginals.extend(weights @ paths / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
        log_partition += np.log(weights.sum())
    for actual, expected in zip(
        quality.forward_backward(emissions, transitions, offsets),
        (marginals, transition_counts, log_partition),
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_document_score_is_length_weighted_mean_of_line_scores(model):
    rng = random.Random(1)
    lines = [random_sentence(rng) for _ in range(4)] + [
        random_low_quality_text(rng) for _ in range(3)
    ]
    (score,), line_scores = model.score(Texts.of(pa.array(["\n".join(lines)])))
    assert np.round(line_scores[0].as_py()).tolist() == [1, 1, 1, 1, 0, 0, 0]
    assert score == pytest.approx(
        np.average(
            line_scores[0].as_py(), weights=[len(line.encode()) + 1 for line in lines]
        )
    )
    assert np.trace(model.transitions) > model.transitions.sum() / 2


def test_edge_case_scores_are_independent_of_batching(spark, model):
    texts = [*EDGE_CASE_TEXTS, "A fine line.\n" * 20_000]
    rows = [*enumerate(texts), (None, "x"), (3, "x")]
    scored_rows = quality.score_quality(documents(spark, rows), model).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert 0 <= row.score <= 1 and row.kept == "mine"
        assert row.score == pytest.approx(
            model.score(Texts.of(pa.array([row.text or ""])))[0][0], abs=1e-9
        )


def test_filtering_scores_once_and_preserves_columns(spark, model):
    rng = random.Random(2)
    docs_df = documents(
        spark, [(1, random_sentence(rng)), (2, random_low_quality_text(rng))]
    )
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert (
        collect_row_counts(filtered_df)
        == collect_row_counts(docs_df.where("doc_id = 1"))
        and get_executed_plan(filtered_df).count("ArrowEvalPython") <= 2
    )


def test_scores_default_to_one_half_without_valid_labels(spark):
    docs_df = documents(spark, [(1, "Some text."), (2, None)])
    labels_df = spark.createDataFrame(
        [(1, None), (7, 1), (None, 0)], "doc_id long, quality int"
    )
    scored_df = quality.score_quality(
        docs_df, quality.fit_quality_model(docs_df, labels_df)
    )
    assert collect_row_counts(scored_df, "score") == {(0.5,): 2}


def test_held_out_recall_is_high_for_both_classes(spark, tables):
    scores = collect_by_key(queries.quality_scores(spark, tables), "doc_id")
    for label in (0, 1):
        rows = [
            scores[row["doc_id"]]
            for row in read_table_rows(tables, "labels")
            if row["quality"] == label
        ]
        assert (
            np.mean([row["predicted"] == label for row in rows if row["held_out"]])
            >= 0.9
        )
