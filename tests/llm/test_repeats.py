import hashlib
import random
import re
from collections import Counter

import pytest

from stillroom.llm import queries, repeats
from tests.helpers import read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    apply_random_edits,
    random_text,
)


def brute_force_repeats(rows: list[tuple], window: int = 100) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if data[offset : offset + window] in seen:
                removal_mask[offset : offset + window] = b"x" * window
            seen.add(data[offset : offset + window])
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        )
    return Counter(results[row] for row in rows)


@pytest.mark.parametrize(
    "window, options", [(100, {"shard_bytes": 3000, "pieces_per_anchor": 5}), (32, {})]
)
def test_substring_deduplication_matches_brute_force(
    spark, as_if_large, window, options
):
    rng = random.Random(window)
    passage = random_text(rng, 70)
    phrase = random_text(rng, 9)
    fibonacci_words = ["a", "ab"]
    for _ in range(14):
        fibonacci_words.append(fibonacci_words[-1] + fibonacci_words[-2])
    window_text = "".join(rng.choices("0123456789", k=window))
    texts = [
        *(
            f"{random_text(rng, rng.randint(0, 30))} {apply_random_edits(rng, passage, rng.randint(0, 4))}"
            for _ in range(30)
        ),
        *(
            f"{random_text(random.Random(i % 7), 9)} {phrase} {random_text(rng, 9)}"
            for i in range(40)
        ),
        *(
            window_text,
            window_text,
            window_text[1:],
            window_text[:-1] + "x",
            window_text[:20],
            window_text[20:],
            "q" * window,
            "r" * (window + 1),
        ),
        *(
            fibonacci_words[-1],
            "é" * 300,
            "abc" * 400,
            "\x00\x01" * 200,
            "".join(rng.choices("ab", [20, 1], k=4000)),
        ),
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    rows += [*2 * [(-300, random_text(rng, 50))], rows[3], (None, passage)]
    actual = repeats.deduplicate_substrings(
        documents(spark, rows), window, **options
    ).collect()
    assert Counter(
        (*row[:2], tuple(map(tuple, row.spans)), row.kept) for row in actual
    ) == brute_force_repeats(rows, window)


def test_passage_shared_by_documents_with_same_id_is_kept_once(spark):
    passage = random_text(random.Random(0), 40)
    actual = repeats.deduplicate_substrings(
        documents(spark, [(1, f"<{passage}"), (1, f">{passage}")])
    ).collect()
    assert sorted(len(row.kept) for row in actual) == [1, len(passage.encode()) + 1]


def test_repeated_passages_query_matches_brute_force(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_tables, "documents")
    ]
    assert collect_row_counts(
        queries.repeated_passages(spark, small_tables)
    ) == Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeats(rows)
    )
