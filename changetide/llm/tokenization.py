"""Batch tokenization. Most words repeat, so each is encoded once and then served from a cache."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from changetide.llm.arrays import TokenizedTexts, flatten_lists

WORD_CACHE_BYTES = 32 * 2**20
TOKEN_IDS_TYPE = pa.list_(pa.int32())

_WORD_BATCH_SIZE = 8192
_WHITE_SPACE_PROBE = "  It's a\ttest,  of\r\n\n12 34 . . word ends \x0b\x0c\u0301e 's "


def resolve_vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class WordTokenCache:
    """An Arrow-backed cache of token ids per word, limited to roughly ``max_bytes``."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[list[int]]],
        max_bytes: int = WORD_CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the per-text offsets into it."""
        cache_indices = self._learn(words.vocabulary.cast(pa.string()))
        ids, word_offsets = flatten_lists(
            self._ids.take(cache_indices).take(words.codes)
        )
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids, word_offsets[words.bounds]

    def _learn(self, vocabulary: pa.Array) -> np.ndarray:
        """Cache any missing words and return each word's cache index. ``vocabulary`` must have no duplicates."""
        vocab_indices = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = vocabulary.take(misses)
        batches = (
            new_words[start : start + _WORD_BATCH_SIZE].to_pylist()
            for start in range(0, len(new_words), _WORD_BATCH_SIZE)
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    pa.array(self._encode_words(batch), TOKEN_IDS_TYPE)
                    for batch in batches
                ),
            ]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices


class TextEncoder:
    """Encode texts with the ``tokenizers`` library, without added special tokens, padding or truncation.

    Tokenizers that discard whitespace are applied per word through a cache; all others encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        full_text_ids, *per_word_ids = self._encode_each(
            [_WHITE_SPACE_PROBE, *_WHITE_SPACE_PROBE.split()]
        )
        self._memo = (
            WordTokenCache(self._encode_each)
            if full_text_ids == [token for ids in per_word_ids for token in ids]
            else None
        )

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        if self._memo:
            ids, offsets = self._memo.encode(TokenizedTexts.split(texts))
        else:
            ids, offsets = flatten_lists(
                pa.array(self._encode_each(texts.to_pylist()), TOKEN_IDS_TYPE)
            )
        return np.insert(ids.astype("<u4"), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the per-process encoder for a tokenizer's JSON definition. Its word cache is reused across tasks."""
    return TextEncoder(definition)
