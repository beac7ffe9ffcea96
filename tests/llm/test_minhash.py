import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from stillroom.llm import minhash, queries, queries_sql
from stillroom.llm.corpus import TABLE_SCHEMAS
from stillroom.llm.text import Texts
from tests.helpers import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    collect_row_counts,
    documents,
    apply_random_edits,
    random_text,
    find_connected_components,
    words,
)


def brute_force_groups(rows: list[tuple]) -> Counter:
    tokenized = [split_on_whitespace(text) for _, text in rows]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    docs_with_id = [
        (doc_id, shingles)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
        if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in itertools.combinations(docs_with_id, 2)
        if x and 100 * len(x & y) >= 75 * len(x | y)
    ]
    roots = find_connected_components(dict(docs_with_id), edges)
    return Counter(
        (doc_id, len(shingles), roots.get(doc_id), doc_id == roots.get(doc_id))
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    )


def make_edge_case_texts(rng: random.Random) -> list[str]:
    original = random_text(rng, 90)
    passage = random_text(rng, 80)
    chain = [random_text(rng, 100)]
    long_doc = words(rng, 104)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    return [
        *chain,
        *(
            apply_random_edits(
                rng,
                apply_random_edits(random.Random(i % 9), original, 2),
                rng.randint(0, 3),
            )
            for i in range(150)
        ),
        *(f"{passage} {random_text(rng, rng.randint(8, 60))}" for _ in range(120)),
        # Sharing 75 of 100 shingles meets the Jaccard threshold; sharing 74 does not.
        *(" ".join(tokens) for tokens in (long_doc, long_doc[:79], long_doc[26:])),
        *(random_text(rng, rng.randint(1, 40)) for _ in range(30)),
        *[
            "Short  TEXT",
            "short text",
            "short text too",
            "Éa b",
            "éa b",
            *2 * EDGE_CASE_TEXTS,
            *40 * [passage.upper()],
        ],
    ]


def test_groups_match_brute_force_with_small_blocks(spark, as_if_large):
    rng = random.Random(0)
    texts = make_edge_case_texts(rng)
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[0], rows[30], (None, texts[0]), (None, None)]
    groups_df = minhash.group_near_duplicates(
        documents(spark, rows), minhash.MinHashSettings(block_shingles=3000)
    )
    assert collect_row_counts(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_groups(rows)


def test_signatures_estimate_jaccard_similarity():
    tokens = words(random.Random(0), 404)
    settings = minhash.MinHashSettings(bands=256)
    shingle_sets = settings.shingle_sets(
        Texts.of(pa.array([" ".join(tokens[:304]), " ".join(tokens[100:])]))
    )
    signature_a, signature_b = settings.signatures(*shingle_sets)
    assert (signature_a == signature_b).mean() == pytest.approx(0.5, abs=0.05)


def test_near_duplicates_query_matches_sql(spark, tables):
    assert_matches_sql(
        queries.near_duplicates(spark, tables),
        tables,
        queries_sql.NEAR_DUPLICATES,
        tables=TABLE_SCHEMAS,
    )
