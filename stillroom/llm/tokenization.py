"""Batch tokenization using the ``tokenizers`` library."""

import functools
import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stillroom.core import storage
from stillroom.llm import text
from stillroom.llm.arrays import counts_to_offsets, concat_ranges

# Limits on the per-worker token id cache: number of words, and bytes per word.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 32

_WORDS_PER_CALL = 64


@dataclass(frozen=True)
class TokenEncoder:
    """A serialized tokenizer definition, shipped to executors with the job, and the end-of-document token id.

    Set ``by_word`` if the tokenizer discards whitespace and tokenizes each word independently. Each distinct word is
    then encoded once instead of at every occurrence, which produces the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> "TokenEncoder":
        if (content := storage.read_file(path)) is None:
            raise FileNotFoundError(path)
        return cls(content.decode(), end_id, by_word)

    def encode(self, texts: text.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and the concatenated token ids. Both include the end ids."""
        tokenizer, cache = _load_tokenizer(self.definition)
        if self.by_word:
            counts, ids = _encode_by_word(tokenizer, cache, texts)
        else:
            sequences = [
                enc.ids
                for enc in tokenizer.encode_batch_fast(
                    texts.strings(), add_special_tokens=False
                )
            ]
            counts = np.array([len(seq) for seq in sequences])
            ids = np.fromiter(itertools.chain(*sequences), np.uint32)
        return counts + 1, np.insert(ids, np.cumsum(counts), self.end_id)


@functools.lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, dict[bytes, bytes]]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def _encode_by_word(
    tokenizer: Tokenizer, cache: dict[bytes, bytes], texts: text.Texts
) -> tuple[np.ndarray, np.ndarray]:
    buffers = [None, pa.py_buffer(texts.offsets), pa.py_buffer(texts.content)]
    word_lists = pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    )
    dict_encoded = word_lists.values.cast(pa.large_binary()).dictionary_encode()
    words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    packed_ids = list(map(cache.get, words))
    cache_misses = [idx for idx, ids in enumerate(packed_ids) if ids is None]
    for idx, ids in zip(
        cache_misses, _encode_words(tokenizer, [words[idx] for idx in cache_misses])
    ):
        packed_ids[idx] = ids
        if len(cache) < MAX_CACHED_WORDS and len(words[idx]) <= MAX_CACHED_WORD_BYTES:
            cache[words[idx]] = ids
    lengths = np.fromiter(map(len, packed_ids), np.int64) // 4
    codes = dict_encoded.indices.to_numpy()
    ids = np.frombuffer(b"".join(packed_ids), np.uint32)[
        concat_ranges(counts_to_offsets(lengths)[codes], lengths[codes])
    ]
    return (
        np.diff(counts_to_offsets(lengths[codes])[word_lists.offsets.to_numpy()]),
        ids,
    )


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """Return each word's token ids, packed as 32-bit integers."""
    packed_ids = []
    for offset in range(0, len(words), _WORDS_PER_CALL):
        batch = [
            word.decode(errors="replace")
            for word in words[offset : offset + _WORDS_PER_CALL]
        ]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32).tobytes()
        bounds = 4 * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
        packed_ids += [
            ids[start:end] for start, end in itertools.pairwise(bounds.tolist())
        ]
    return packed_ids
