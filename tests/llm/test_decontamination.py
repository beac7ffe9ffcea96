import itertools
import random
from collections import Counter

from stillroom.llm import decontamination, queries, queries_sql
from stillroom.llm.corpus import TABLE_SCHEMAS
from tests.helpers import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_on_punctuation,
    collect_row_counts,
    documents,
    random_text,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    doc_id: int | None, text: str | None, items: list[tuple]
) -> tuple:
    doc_words = split_on_punctuation(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_on_punctuation(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in itertools.groupby(
            range(len(doc_words)), hit_positions.__contains__
        )
        if is_hit
    ]
    item_ids = tuple(sorted(map(str, matched_ids - {None})))
    spans = tuple((run[0], run[-1] + 1) for run in runs)
    return (
        doc_id,
        len(doc_words),
        len(hit_positions),
        item_ids,
        spans,
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


def test_contamination_matches_brute_force(spark, as_if_large):
    rng = random.Random(0)
    long_item = words(rng, 40)
    other_item = words(rng, 13)
    items = [
        (9, " ".join(long_item)),
        (10, " ".join(long_item[20:] + other_item)),
        (2, "Solo"),
        (3, "two, WORDS"),
        (4, "a b a b a b"),
    ]
    items += [
        items[0],
        (5, None),
        (6, "?!"),
        (None, "no id at all here"),
        (7, "la " * 20),
    ]
    texts = [
        *(
            " ".join(long_item[start:end])
            for start, end in ((0, 40), (0, 12), (27, 40), (5, 18))
        ),
        *(
            f"{random_text(rng, num_words)} {' '.join(long_item[:13])}"
            for num_words in (246, 247, 248)
        ),
        "-".join(long_item[10:30]).title().replace("É", "é")
        + " between "
        + "\n".join(other_item),
        " ".join([*long_item[:6], "changed", *long_item[7:19]]),
        *(
            "solo",
            "SOLO solo soloist",
            "two",
            "words two words",
            "a b a b a b a b a",
            "no id at all here",
            "la " * 500,
        ),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "clean"),
        (None, "solo"),
        (None, "clean"),
    ]
    actual = decontamination.find_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    ).collect()
    actual = Counter(
        (*row[:3], tuple(row["items"]), tuple(map(tuple, row.spans)), row.contaminated)
        for row in actual
    )
    assert actual == Counter(brute_force_contamination(*row, items) for row in rows)


def test_empty_benchmark_drops_no_rows(spark):
    docs_df = documents(spark, [(1, "words"), (1, "words"), (None, None)])
    assert collect_row_counts(
        decontamination.drop_contaminated(
            docs_df, spark.createDataFrame([], ITEMS_SCHEMA)
        )
    ) == collect_row_counts(docs_df)


def test_contamination_query_matches_sql(spark, tables):
    assert_matches_sql(
        queries.contamination(spark, tables),
        tables,
        queries_sql.CONTAMINATION,
        tables=TABLE_SCHEMAS,
    )
