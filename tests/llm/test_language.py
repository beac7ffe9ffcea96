import numpy as np
import pytest

from stillroom.llm import language, queries
from tests.helpers import collect_by_key, read_table_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_row_counts, documents

SAMPLES = {
    "en": "the weather was rather nice with them",
    "el": "ο καιρός ήταν πολύ καλός",
    "zh": "今天天气很好",
}


def test_held_out_predictions_are_accurate_and_calibrated(spark, tables):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(tables, "documents")
    }
    rows = [
        row
        for row in collect_by_key(queries.languages(spark, tables), "doc_id").values()
        if row["held_out"]
    ]
    accuracy = np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in rows])
    assert accuracy >= 0.97 and np.mean(
        [row["score"] for row in rows]
    ) == pytest.approx(accuracy, abs=0.03)


def test_model_learns_rare_languages_and_handles_edge_cases(spark):
    majority_rows = [(f"{SAMPLES['en']} {i}", "en") for i in range(300)]
    training_rows = [
        *majority_rows,
        (SAMPLES["el"], "el"),
        (SAMPLES["zh"], "zh"),
        ("unlabelled", None),
        (None, "xx"),
        ("12", "yy"),
    ]
    model = language.fit_language_model(
        spark.createDataFrame(training_rows, "text string, lang string"),
        max_documents=8,
    )
    assert model.languages == ("el", "en", "zh")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "12 + 3 = 15", "ΚΑΙΡΌΣ ΚΑΛΌΣ", "天气很好"]),
        (None, "the weather"),
        (None, "the weather"),
    ]
    predictions = language.identify_language(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    lang_by_text = {row.text: row.lang_pred for row in predictions}
    assert {text for text, lang in lang_by_text.items() if lang == "und"} == {
        None,
        "",
        " \t\r\n",
        "\x00",
        "12 + 3 = 15",
    }
    assert [
        lang_by_text[text] for text in ("ΚΑΙΡΌΣ ΚΑΛΌΣ", "天气很好", "the weather")
    ] == ["el", "zh", "en"]


def test_model_without_training_rows_predicts_undetermined(spark):
    model = language.fit_language_model(
        spark.createDataFrame([], "text string, lang string")
    )
    predictions_df = language.identify_language(documents(spark, [(1, "words")]), model)
    assert collect_row_counts(predictions_df, "lang_pred", "score") == {("und", 0.0): 1}


def test_idf_is_computed_over_all_rows(spark):
    texts = ["abc abc", "abd", "abd", None]
    doc_frequencies = np.bincount(
        language.count_ngrams([text or "" for text in texts]).features,
        minlength=language.NUM_FEATURES,
    )
    idf = language.compute_idf(documents(spark, enumerate(texts)))
    np.testing.assert_allclose(idf, 1 + np.log(5 / (1 + doc_frequencies)), rtol=1e-6)


def test_ngrams_ignore_case_and_adjacent_texts():
    single = language.count_ngrams(["été, là"])
    batched = language.count_ngrams(["xyz", "ÉTÉ; LÀ", "abc"])
    doc_slice = slice(*batched.offsets[1:3])
    assert (
        single.features.tolist() == batched.features[doc_slice].tolist()
        and single.counts.tolist() == batched.counts[doc_slice].tolist()
    )


def test_l1_penalty_zeroes_uninformative_feature_weights():
    examples = [
        (np.array([label, 2 + i]), np.array([1, 0.001], np.float32), label)
        for i in range(20)
        for label in (0, 1)
    ]
    weights = language.fit_ftrl(examples, classes=2)
    assert np.flatnonzero(weights.any(1)).tolist() == [0, 1] and weights[:2].argmax(
        1
    ).tolist() == [0, 1]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(1)
    assert language.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
