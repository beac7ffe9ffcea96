import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

import corpus_pipeline
from stillroom.core.runtime import save
from stillroom.llm import queries
from stillroom.llm.corpus import TABLE_SCHEMAS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    apply_random_edits,
    random_text,
)


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [random_text(rng, 60).capitalize() + "." for _ in range(60)]
    # Synthetic text, deliberately corrupted for this test.
    low_quality_texts = [
        random_text(rng, 40).upper().replace(" ", "### ") for _ in range(20)
    ]
    duplicates = [clean_texts[0], apply_random_edits(rng, clean_texts[1], 1)]
    rows = [
        (doc_id, text, "ab"[doc_id % 2])
        for doc_id, text in enumerate([*clean_texts, *low_quality_texts, *duplicates])
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 60)} for doc_id in range(10, 75)
    ]
    data_dir = write_tables(
        tmp_path,
        labels=labels,
        benchmark=[{"item_id": 1, "text": clean_texts[2][:200]}],
    )
    results = [documents(spark, [*rows, rows[5]])]
    for _, stage in corpus_pipeline.STAGES:
        results.append(save(stage(spark, results[-1], data_dir)))
    assert all(df.columns == results[0].columns for df in results[:-1])
    high_quality_ids, deduplicated_ids, decontaminated_ids, mixed_ids, written_ids = (
        sorted(row.doc_id for row in df.collect()) for df in results[1:]
    )
    assert high_quality_ids == sorted([*range(60), 5, 80, 81])
    assert deduplicated_ids == list(range(60))
    assert decontaminated_ids == [0, 1, *range(3, 60)]
    assert set(mixed_ids) <= set(decontaminated_ids) and [
        sum(doc_id % 2 == source_index for doc_id in mixed_ids)
        for source_index in (0, 1)
    ] == [20, 39]
    assert written_ids == mixed_ids


def test_edge_case_rows_pass_through_all_stages(spark, tmp_path):
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "x")]
    ]
    output_df = corpus_pipeline.run(spark, write_tables(tmp_path, documents=rows))
    assert collect_row_counts(output_df, "doc_id") == {
        (doc_id,): 1 for doc_id in [*range(len(EDGE_CASE_TEXTS)), None]
    }


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.pii_summary,
        queries.quality_scores,
        queries.languages,
        queries.license_notices,
        queries.similar_vectors,
        queries.repeated_passages,
    ],
)
def test_empty_tables_produce_empty_results(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []
