"""Tests that compare model fitting, clustering and search with brute-force NumPy implementations."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stillroom.operators import learning, search, vocabulary
from stillroom.operators.vocabulary import Vocabulary
from stillroom.plans.classifier import load_classifier, save_classifier
from stillroom.plans.search_index import build_index, search_index
from stillroom.queries import vectors
from tests.helpers import collect_by_key, collect_rows, read_table_rows


@pytest.fixture(params=["tables", "odd_tables"])
def folder(request):
    if request.param == "odd_tables":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def l2_normalize(matrix) -> np.ndarray:
    matrix = np.array(matrix, float)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=-1, keepdims=True), 1e-300)


def load_valid_embeddings(
    folder: str, table: str, vocabulary: str | None = None
) -> tuple[list[dict], np.ndarray]:
    rows = sorted(
        read_table_rows(folder, table), key=lambda row: row.get("label_id", 0)
    )
    rows = [
        row
        for row in rows
        if row.get("vocabulary") == vocabulary and len(row["embedding"] or []) == 64
    ]
    rows = [row for row in rows if np.isfinite(np.array(row["embedding"], float)).all()]
    return rows, l2_normalize([row["embedding"] for row in rows])


def cosine_similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[:, None] * b).sum(axis=-1)


def examples(spark, embeddings: list, labels: list):
    return spark.createDataFrame(
        pa.table({"embedding": embeddings, "reviewed_label": labels})
    )


def test_fitted_softmax_scale_minimizes_loss(spark, folder):
    (images, image_vectors), (labels, label_vectors) = load_valid_embeddings(
        folder, "image_vectors"
    ), load_valid_embeddings(folder, "label_vectors", "base")
    label_names = [row["label"] for row in labels]
    pairs = [
        (i, label_names.index(row["reviewed_label"]))
        for i, row in enumerate(images)
        if row["reviewed_label"] in label_names
    ]
    similarity = cosine_similarities(image_vectors, label_vectors)
    margins = np.array([similarity[i] - similarity[i, target] for i, target in pairs])
    scales = np.append(np.geomspace(1, 1000, 8000), 100)
    losses = [np.logaddexp.reduce(scale * margins, axis=1).mean() for scale in scales]
    expected = [len(pairs), scales[np.argmin(losses)], min(losses), losses[-1]]
    assert list(vectors.fit_softmax_scale(spark, folder).first()) == pytest.approx(
        expected, rel=7e-4
    )


@pytest.mark.parametrize(
    ("embeddings", "labels", "expected"),
    [
        (
            [[1.0, 0.9]],
            ["a"],
            (1, 1000, np.exp(-100 / 1.81**0.5), np.log1p(np.exp(-10 / 1.81**0.5))),
        ),
        ([[1.0, 0.0]], ["a"], (1, 1000, 0, np.exp(-100))),
        ([[1.0, 0.0]], ["b"], (1, 1, np.log1p(np.e), 100)),
        ([[0.0, 0.0], [2.0, 2.0]], ["a", "b"], (2, 100, np.log(2), np.log(2))),
    ],
    ids=["always right", "loss underflows", "always wrong", "constant"],
)
def test_fit_softmax_scale_edge_cases(spark, embeddings, labels, expected):
    fit = learning.fit_softmax_scale(
        examples(spark, embeddings, labels), Vocabulary.of("ab", np.eye(2))
    )
    assert fit == pytest.approx(expected, rel=1e-6, abs=0)


def test_fit_softmax_scale_returns_nulls_without_matching_labels(spark):
    fit = learning.fit_softmax_scale(
        examples(spark, [[1.0, 0.0]], ["A"]), Vocabulary.of("ab", np.eye(2))
    )
    assert fit == (0, None, None, None)


def test_refined_labels_match_reference_k_means(spark, folder):
    (images, image_vectors), (labels, centroids) = load_valid_embeddings(
        folder, "image_vectors"
    ), load_valid_embeddings(folder, "label_vectors", "base")
    hashes = [
        row["image_hash"] for row, vector in zip(images, image_vectors) if vector.any()
    ]
    label_names = [
        row["label"] for row, vector in zip(labels, centroids) if vector.any()
    ]
    image_vectors, centroids = (
        image_vectors[image_vectors.any(axis=1)],
        centroids[centroids.any(axis=1)],
    )
    initial_assignments = assignments = cosine_similarities(
        image_vectors, centroids
    ).argmax(axis=1)
    for _ in range(10):
        for i in np.unique(assignments):
            centroids[i] = l2_normalize(image_vectors[assignments == i].sum(axis=0))
        assignments = cosine_similarities(image_vectors, centroids).argmax(axis=1)
    rows = collect_by_key(vectors.refine_label_vectors(spark, folder), "image_hash")
    assert set(rows) == set(hashes)
    for key, initial_cluster, similarity in zip(
        hashes, initial_assignments, cosine_similarities(image_vectors, centroids)
    ):
        assert rows[key]["first_label"] == label_names[initial_cluster]
        assert (
            rows[key]["final_label"]
            in np.array(label_names)[similarity > similarity.max() - 1e-12]
        )
        assert rows[key]["similarity"] == pytest.approx(similarity.max())


def test_classifier_holdout_accuracy_is_comparable_to_baselines(spark, tables):
    (images, image_vectors), (labels, label_vectors) = load_valid_embeddings(
        tables, "image_vectors"
    ), load_valid_embeddings(tables, "label_vectors", "base")
    rows = collect_by_key(vectors.train_tag_classifier(spark, tables), "image_hash")
    assert set(rows) == {image["image_hash"] for image in images}
    holdout = [
        (
            image["reviewed_label"],
            rows[image["image_hash"]],
            labels[similarity.argmax()]["label"],
        )
        for image, similarity in zip(
            images, cosine_similarities(image_vectors, label_vectors)
        )
        if rows[image["image_hash"]]["subset"] == "holdout"
    ]
    accuracy = np.mean(
        [row["predicted_label"] == true_label for true_label, row, _ in holdout]
    )
    assert len(holdout) >= 50 and all(
        row["image_hash"][-1] in "0123" for _, row, _ in holdout
    )
    assert (
        accuracy
        >= np.mean(
            [
                zero_shot_label == true_label
                for true_label, _, zero_shot_label in holdout
            ]
        )
        - 0.03
    )
    assert np.mean([row["confidence"] for _, row, _ in holdout]) == pytest.approx(
        accuracy, abs=0.15
    )

    subsets = np.array([rows[image["image_hash"]]["subset"] for image in images])
    true_labels = np.array([image["reviewed_label"] or "" for image in images])
    classes = np.unique(true_labels[subsets == "train"])
    centroids = l2_normalize(
        [
            image_vectors[(subsets == "train") & (true_labels == label)].mean(axis=0)
            for label in classes
        ]
    )
    assert (
        accuracy
        >= np.mean(
            (
                classes[cosine_similarities(image_vectors, centroids).argmax(axis=1)]
                == true_labels
            )[subsets == "holdout"]
        )
        - 0.03
    )


def test_holdout_labels_do_not_leak_into_training(spark, tables, tmp_path):
    source_table = pq.read_table(f"{tables}/image_vectors.parquet")
    label = load_valid_embeddings(tables, "label_vectors", "base")[0][0]["label"]
    relabelled_rows = [
        row | {"reviewed_label": label} if row["image_hash"][-1] in "0123" else row
        for row in source_table.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(relabelled_rows, source_table.schema),
        tmp_path / "image_vectors.parquet",
    )
    (tmp_path / "label_vectors.parquet").symlink_to(f"{tables}/label_vectors.parquet")
    before_df, after_df = (
        vectors.train_tag_classifier(spark, folder).drop("subset")
        for folder in (tables, str(tmp_path))
    )
    assert collect_by_key(before_df, "image_hash") == collect_by_key(
        after_df, "image_hash"
    )


@pytest.mark.parametrize(
    ("embedding", "label", "predicted"),
    [([1.0, 0.0], None, None), ([0.0, 0.0], "b", "a")],
)
def test_classifier_handles_degenerate_training_data(
    spark, tmp_path, embedding, label, predicted
):
    images_df = examples(spark, [embedding, [1.0]], [label, "a"])
    save_classifier(
        spark,
        str(tmp_path),
        *learning.train_classifier(images_df, Vocabulary.of("ab", np.eye(2))),
    )
    (row,) = learning.classify(
        images_df, *load_classifier(spark, str(tmp_path), 2)
    ).collect()
    assert row.predicted_label == predicted and (row.confidence is None) == (
        predicted is None
    )


def test_approximate_search_has_high_recall(spark, folder):
    (images, image_vectors), (prompts, prompt_vectors) = load_valid_embeddings(
        folder, "image_vectors"
    ), load_valid_embeddings(folder, "label_vectors", "search")
    exact_similarities = {
        prompt["label_id"]: dict(
            zip((image["image_hash"] for image in images), similarity)
        )
        for prompt, similarity in zip(
            prompts, cosine_similarities(prompt_vectors, image_vectors)
        )
    }
    rows = collect_rows(vectors.approx_search_images(spark, folder))
    assert sorted((row["label_id"], row["match_rank"]) for row in rows) == [
        (i, n) for i in exact_similarities for n in range(1, 11)
    ]
    for row in rows:
        assert row["similarity"] == pytest.approx(
            exact_similarities[row["label_id"]][row["image_hash"]]
        )
    hits = [
        row["similarity"]
        >= sorted(exact_similarities[row["label_id"]].values())[-10] - 1e-12
        for row in rows
    ]
    assert np.mean(hits) >= 0.95


def test_search_prunes_partitions_and_is_exact_when_probing_all_cells(
    spark, tables, tmp_path
):
    images_df, (prompts,) = vectors.read_embeddings(
        spark, tables
    ), vectors.read_vocabularies(spark, tables, "search")
    first_prompt = prompts.where(np.arange(len(prompts)) == 0)
    build_index(images_df, str(tmp_path), 64)
    exact_matches = sorted(search.search_images(images_df, first_prompt).collect())
    assert (
        sorted(search_index(spark, str(tmp_path), first_prompt, probes=1000).collect())
        == exact_matches
    )
    cells = spark.read.parquet(str(tmp_path / "cells")).collect()
    farthest_cell = min(
        cells, key=lambda row: first_prompt.vectors[0] @ row.centre
    ).cell
    for part_file in (tmp_path / "entries" / f"cell={farthest_cell}").glob("part-*"):
        part_file.write_bytes(b"damaged on purpose, so that reading it would fail")
    assert search_index(spark, str(tmp_path), first_prompt, at_least=10).count() == 10


def test_index_maintains_recall_on_unclustered_embeddings(spark, tmp_path):
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(8000, 64)).astype(np.float32)
    images_df = spark.createDataFrame(
        pa.table({"image_hash": map(str, range(8000)), "embedding": list(embeddings)})
    )
    prompts = Vocabulary.of(["prompt"] * 30, rng.normal(size=(30, 64)))
    build_index(images_df, str(tmp_path), 64)
    exact_matches, approx_matches = (
        set(result_df.select("label_id", "image_hash").collect())
        for result_df in (
            search.search_images(images_df, prompts),
            search_index(spark, str(tmp_path), prompts),
        )
    )
    assert len(exact_matches & approx_matches) >= 0.88 * len(exact_matches)


def test_probed_cell_fraction_decreases_with_index_size(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(0)
    probed_fractions = {}
    for count in (3000, 48_000):
        centroids = rng.normal(size=(count // 100, 64))
        embeddings = (
            centroids.repeat(100, axis=0) + 0.4 * rng.normal(size=(count, 64))
        ).astype(np.float32)
        images_df = spark.createDataFrame(
            pa.table(
                {
                    "image_hash": map(str, rng.permutation(count)),
                    "embedding": list(embeddings),
                }
            )
        )
        prompts, path = Vocabulary.of(["prompt"] * 20, centroids[:20]), str(
            tmp_path / str(count)
        )

        def search_cells_spy(entries_df, prompts, probe_mask, matches, count=count):
            probed_fractions[count] = probe_mask.mean()
            return search.search_cells(entries_df, prompts, probe_mask, matches)

        monkeypatch.setattr(
            "stillroom.plans.search_index.search_cells", search_cells_spy
        )
        build_index(images_df, path, 64)
        tenth_best = np.sort(prompts.vectors @ l2_normalize(embeddings).T)[:, -10]
        approx_matches = search_index(spark, path, prompts).collect()
        assert (
            np.mean(
                [
                    row.similarity >= tenth_best[row.label_id] - 1e-9
                    for row in approx_matches
                ]
            )
            >= 0.9
        )
    assert probed_fractions[48_000] < probed_fractions[3000] / 3
