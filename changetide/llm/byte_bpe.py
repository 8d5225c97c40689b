"""Byte-level BPE in linear time, by backtracking over the matches of an Aho-Corasick automaton.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*: merging
the pair's bytes in isolation yields the same two tokens (van Antwerpen and Neubeck, 2024). The encoder
therefore picks the longest token compatible with the previous one, and backtracks if there is none.
At most one valid sequence reaches each position, so no position is visited twice.

pyahocorasick matches strings, so bytes are decoded as Latin-1, which maps each byte to one character.
Letter and digit classes depend on the Unicode version of the ``regex`` package, so a library with
older Unicode tables may split newer characters differently.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache, partial
from itertools import batched, pairwise
from math import inf
from pathlib import Path

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, transform

from changetide.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
)
from changetide.llm.corpus import select_id_and_text
from changetide.llm.tasks import map_column
from changetide.llm.tokenization import WordTokenCache

# GPT-2's pre-tokenization pattern. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

REMEMBERED_PAIRS = 2**18
PIECES_AT_ONCE = 2**18

_NO_TOKEN = -1


def encode_documents(
    docs: DataFrame,
    ranks_file: str | Path,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each row to ``doc_id, ids`` using the ranks in a ``.tiktoken`` file, without special tokens.

    With ``round_trip``, the same task also decodes the ids into a binary column ``decoded``.

    Null or empty text yields no ids. Runtime is linear in text length, even for a single very long word.
    Rows are encoded independently, regardless of id. Other columns are ignored, and empty input
    produces empty output.
    """
    encode_batch = partial(_encode, Path(ranks_file).read_bytes(), pattern, round_trip)
    output_schema = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return map_column(select_id_and_text(docs), "text", encode_batch, output_schema)


def decode_documents(encoded_df: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Decode ``doc_id, ids`` rows to ``doc_id, decoded``. The output is binary, since ids may end mid-character.

    A null list decodes to empty bytes. Null or out-of-vocabulary ids decode to U+FFFD.
    """
    ids = transform(
        col("ids").cast("array<int>"), lambda token: coalesce(token, lit(-1))
    )
    ids_df = encoded_df.select("doc_id", ids.alias("ids"))
    return map_column(
        ids_df, "ids", partial(_decode, Path(ranks_file).read_bytes()), "decoded binary"
    )


class BytePairCodec:
    """Batch encoder and decoder for one vocabulary, which must have a token for each of the 256 bytes."""

    def __init__(self, ranks_file_content: bytes, pattern: str = SPLIT_PATTERN):
        lines = (
            line.split() for line in ranks_file_content.splitlines() if line.strip()
        )
        self._ranks = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in lines
        }
        self._ranks.pop("", None)
        if any(chr(byte) not in self._ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._tokens = {_NO_TOKEN: ""} | {
            rank: token for token, rank in self._ranks.items()
        }
        bytes_by_id = (
            self._tokens.get(rank, "").encode("latin-1")
            for rank in range(max(self._tokens) + 2)
        )
        self._bytes = pa.array(
            [token or "\ufffd".encode() for token in bytes_by_id], pa.binary()
        )

        # The automaton reports matches by end position, so match in reverse to get them by start position.
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._automaton.add_word(token[::-1], rank)
        self._automaton.make_automaton()
        self._shorter = {
            rank: self._longest_prefix(token[:-1])
            for token, rank in self._ranks.items()
        }

        self._pattern = regex.compile(pattern)
        self._compatible = lru_cache(REMEMBERED_PAIRS)(self._stay_apart)
        self._memo = WordTokenCache(
            lambda pieces: [self.encode_piece(piece.encode()) for piece in pieces]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = [self._split(text) for text in texts.to_pylist()]
        piece_lists = to_list_array(
            pa.concat_arrays(pieces),
            lengths_to_offsets([len(text_pieces) for text_pieces in pieces]),
        )
        return to_list_array(*self._memo.encode(TokenizedTexts.from_lists(piece_lists)))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        # The unsigned cast makes negative ids large, so all out-of-range ids clip to the last entry (U+FFFD).
        data, token_offsets = flatten_bytes(
            self._bytes.take(ids.astype("u4").clip(max=len(self._bytes) - 1))
        )
        return to_binary_array(data, token_offsets[offsets])

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode one match of the split pattern. As in tiktoken, a piece that is already a token skips merging."""
        text = piece.decode("latin-1")
        if text in self._ranks:
            return [self._ranks[text]]
        # Longest untried token at each position, indexed by bytes remaining. The other candidates are its prefixes.
        candidates = array("i", [_NO_TOKEN]) * (len(text) + 1)
        for end, token in self._automaton.iter(text[::-1]):
            if candidates[end + 1] == _NO_TOKEN:
                candidates[end + 1] = token

        tokens: list[int] = []
        remaining = len(text)
        while remaining:
            if (token := candidates[remaining]) == _NO_TOKEN:
                remaining += len(self._tokens[tokens.pop()])
                continue
            candidates[remaining] = self._shorter[token]
            if self._compatible(tokens[-1] if tokens else _NO_TOKEN, token):
                tokens.append(token)
                remaining -= len(self._tokens[token])
        return tokens

    def _split(self, text: str) -> pa.Array:
        """Pre-tokenize ``text``, holding at most ``PIECES_AT_ONCE`` pieces as Python objects at a time."""
        if len(text) <= PIECES_AT_ONCE:
            return pa.array(self._pattern.findall(text), pa.string())
        batches = batched(
            (match[0] for match in self._pattern.finditer(text)), PIECES_AT_ONCE
        )
        return pa.chunked_array(
            (pa.array(batch, pa.string()) for batch in batches), pa.string()
        ).combine_chunks()

    def _longest_prefix(self, text: str) -> int:
        """Return the id of the longest token that is a prefix of ``text``."""
        while text and text not in self._ranks:
            text = text[:-1]
        return self._ranks.get(text, _NO_TOKEN)

    def _stay_apart(self, before: int, token: int) -> bool:
        """Return whether merging two tokens' bytes (lowest rank first, then leftmost) reproduces those tokens.

        For the first token, ``before`` is ``_NO_TOKEN``, which rejects tokens that no merge sequence produces.
        """
        left = self._tokens[before]
        right = self._tokens[token]
        parts = list(left + right)
        get_rank = self._ranks.get
        ranks = [get_rank(first + second, inf) for first, second in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) < inf:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank(parts[index - 1] + parts[index], inf)
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], inf)
        return parts == ([left, right] if left else [right])


_get_codec = lru_cache(maxsize=1)(BytePairCodec)


def _encode(
    ranks: bytes, pattern: str, round_trip: bool, texts: pa.Array
) -> list[pa.Array]:
    codec = _get_codec(ranks, pattern)
    ids = codec.encode(texts)
    return [ids, codec.decode(ids)] if round_trip else [ids]


def _decode(ranks: bytes, id_lists: pa.ListArray) -> list[pa.Array]:
    return [_get_codec(ranks, SPLIT_PATTERN).decode(id_lists)]
