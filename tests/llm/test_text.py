import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stillroom.llm import text
from stillroom.llm.arrays import smallest_reachable
from stillroom.llm.corpus import with_prefix_sum
from stillroom.llm.training import (
    TEXT_BYTES,
    TEXT_KEY,
    minimize,
    collect_training_sample,
)
from tests.llm.corpora import (
    split_on_punctuation,
    split_on_whitespace,
    documents,
    find_connected_components,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbB9 \n\x0b\x00\x1c.éÉ 😀", max_size=60),
    min_size=1,
    max_size=6,
)


@pytest.mark.parametrize(
    "folding, split",
    [
        (text.WHITESPACE_TABLE, split_on_whitespace),
        (text.PUNCTUATION_TABLE, split_on_punctuation),
    ],
    ids=["white space", "punctuation"],
)
@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_words_match_regex_split_and_hash_without_collisions(folding, split, texts):
    actual = text.Texts.of(pa.array(texts, pa.string())).words(folding)
    expected = [word for content in texts for word in split(content)]
    assert actual.counts.tolist() == [len(split(content)) for content in texts]
    assert [actual.joined(i, i + 1).decode() for i in range(len(expected))] == expected
    hashes = actual.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_batches_cover_all_rows_without_splitting_texts():
    texts = pa.array(["a" * 70, None, "b" * 500, "", "c" * 40, "d" * 40, "e" * 40])
    batches = [batch.strings() for batch in text.iter_batches(texts, size=100)]
    assert len(batches) > 2 and sum(batches, []) == [
        content or "" for content in texts.to_pylist()
    ]
    assert max(map(len, text.iter_batches(pa.nulls(10_000, pa.string())))) == 4096


def test_local_connected_components_match_reference():
    left, right = np.random.default_rng(0).integers(0, 300, (2, 220))
    expected = find_connected_components(range(300), zip(left.tolist(), right.tolist()))
    assert smallest_reachable(300, left, right).tolist() == list(expected.values())


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(
            [2 * x - 2 - 40 * x * (y - x * x), 20 * (y - x * x)]
        )

    assert minimize(rosenbrock, np.zeros(2), 200) == pytest.approx([1, 1], abs=1e-4)


def test_prefix_sum_accumulates_across_range_partitions(spark):
    df = spark.range(50).selectExpr("nullif(id, 49) AS key", "id AS value")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        prefix_sums = with_prefix_sum(df, "value", ["key"], "before").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {row.value: row.before for row in prefix_sums} == {
        value: sum(range(value)) for value in range(50)
    }


def test_training_sample_respects_document_and_byte_limits_without_truncation(spark):
    docs_df = documents(
        spark, enumerate(["a" * 10, "b" * 1000, None, "c" * 20, "d" * 5])
    )
    candidates_df = docs_df.selectExpr(
        TEXT_KEY, TEXT_BYTES, "doc_id AS label", "doc_id AS rank"
    )
    texts, labels = collect_training_sample(
        docs_df, candidates_df, max_documents=4, max_bytes=100
    )
    assert dict(zip(labels, texts.to_pylist())) == {0: b"a" * 10, 2: b"", 3: b"c" * 20}
