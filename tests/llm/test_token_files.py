import itertools
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from stillroom.llm import queries, token_files
from stillroom.llm.rans import FrequencyTable
from stillroom.llm.text import Texts
from stillroom.llm.tokenization import TokenEncoder
from tests.helpers import read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    random_text,
)

TOKENIZER_PATH = str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
BY_WORD, WHOLE = (
    TokenEncoder.from_file(TOKENIZER_PATH, end_id=1, by_word=by_word)
    for by_word in (True, False)
)

TEXT_FRAGMENT_STRATEGY = st.sampled_from(
    [" ", "\n", "\x0b", "\x1c", " ", "́", "'s", "Σ", "<|endoftext|>"]
) | st.text(max_size=4)


def reference_token_ids(content: str | None) -> list[int]:
    return [*TOKENIZER.encode(content or "", add_special_tokens=False).ids, 1]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(TEXT_FRAGMENT_STRATEGY, max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_and_whole_text_encoding_match_reference_tokenizer(texts):
    expected = list(map(reference_token_ids, texts))
    for encoder in (BY_WORD, WHOLE):
        counts, token_ids = encoder.encode(Texts.of(pa.array(texts, pa.string())))
        assert (counts.tolist(), token_ids.tolist()) == (
            list(map(len, expected)),
            sum(expected, []),
        )


@pytest.mark.parametrize(
    "count, symbols", [(1, 1), (5000, 1), (511, 2), (1537, 300), (200_000, 70_000)]
)
def test_blocks_round_trip_and_compress_near_entropy_bound(count, symbols):
    values = np.random.default_rng(0).zipf(1.2, count) % symbols
    counts = np.bincount(values)
    table = FrequencyTable.of(counts)
    block = table.encode(values)
    assert table.decode(block, count).tolist() == values.tolist()
    assert (
        len(block)
        <= -np.log2(counts[values] / count).sum() / 8 * 1.01 + count / 60 + 12
    )


def test_edge_case_rows_round_trip_across_shards_and_blocks(
    spark, as_if_large, tmp_path
):
    rng = random.Random(0)
    output_dir = str(tmp_path / "tokens[1]")
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(0, 90)) for _ in range(80)),
    ]
    rows = [
        *zip(rng.sample(range(-99, 99), len(texts)), texts),
        (None, "last"),
        (200, "a"),
        (200, "a"),
        (200, "b"),
    ]
    manifest = token_files.write_token_files(
        documents(spark, rows), output_dir, BY_WORD, 1500, 300
    ).collect()
    assert 4 < len(manifest) < sum(shard.n_blocks for shard in manifest)
    decoded_rows = sorted(
        token_files.read_token_files(spark, output_dir).collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in decoded_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert [row.start for row in decoded_rows[1:]] == list(
        itertools.accumulate(row.n_tokens for row in decoded_rows[:-1])
    )
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in decoded_rows
    )
    assert actual == Counter(
        (doc_id, *reference_token_ids(text)) for doc_id, text in rows
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(documents(spark, rows), output_dir, BY_WORD)


def test_task_retry_after_partial_write_produces_same_files(
    spark, as_if_large, tmp_path
):
    class FlakyEncoder(TokenEncoder):
        calls = []

        def encode(self, texts):
            self.calls.append(attempt_id := TaskContext.get().taskAttemptId())
            if (
                TaskContext.get().attemptNumber() == 0
                and self.calls.count(attempt_id) == 2
            ):
                raise OSError("made-up loss of an executor")
            return super().encode(texts)

    docs_df = documents(
        spark, [(doc_id, random_text(random.Random(doc_id), 9)) for doc_id in range(80)]
    )
    for dir_name, encoder_cls in (("steady", TokenEncoder), ("retried", FlakyEncoder)):
        token_files.write_token_files(
            docs_df,
            str(tmp_path / dir_name),
            encoder_cls.from_file(TOKENIZER_PATH, 1),
            shard_tokens=1,
        )
    baseline_files, retried_files = (
        {path.name for path in (tmp_path / dir_name).glob("*.rans")}
        for dir_name in ("steady", "retried")
    )
    assert (
        baseline_files == retried_files
        and token_files.read_token_files(spark, str(tmp_path / "retried")).count() == 80
    )


def test_corruption_is_detected_and_isolated_to_affected_block(spark, tmp_path):
    rows = [(0, random_text(random.Random(0), 50))] * 3
    token_files.write_token_files(
        documents(spark, rows), str(tmp_path), WHOLE, block_tokens=1
    )
    (path,) = tmp_path.glob("*.rans")
    original = path.read_bytes()
    for corrupted in (original[:-1] + bytes([original[-1] ^ 1]), original[:-4]):
        path.write_bytes(corrupted)
        assert token_files.ShardReader(str(path)).read_block(1)[
            2
        ].tolist() == reference_token_ids(rows[0][1])
        with pytest.raises(ValueError, match="Damaged block 2"):
            token_files.ShardReader(str(path)).read_block(2)
    for corrupted, section in (
        (original[:60] + b"?" + original[61:], "index"),
        (original[:5], "preamble"),
    ):
        path.write_bytes(corrupted)
        with pytest.raises(ValueError, match=f"Damaged {section}"):
            token_files.ShardReader(str(path))


def test_sample_documents_round_trip(spark, small_tables):
    expected, offset = Counter(), 0
    for row in sorted(
        read_table_rows(small_tables, "documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = np.array(reference_token_ids(row["text"]), "<u4")
        expected[row["doc_id"], offset, len(token_ids), zlib.crc32(token_ids)] += 1
        offset += len(token_ids)
    assert collect_row_counts(queries.token_ids(spark, small_tables)) == expected
