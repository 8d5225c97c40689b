from __future__ import annotations

import base64
import hashlib
import tracemalloc
import unicodedata
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from changetide.llm import byte_bpe, queries
from changetide.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from changetide.llm.tokenization import resolve_vocabulary_file
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, read_texts


def build_tiktoken_encoding(content: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def both(name: str = queries.BYTE_RANKS) -> tuple[BytePairCodec, tiktoken.Encoding]:
    content = resolve_vocabulary_file(name).read_bytes()
    return BytePairCodec(content), build_tiktoken_encoding(content)


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_50k.tiktoken"])
@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(st.text() | st.text("aens 't\n\x1c\x85 =-0é漢"), min_size=1, max_size=5)
)
def test_encoding_matches_tiktoken_and_round_trips(name, texts):
    codec, reference = both(name)
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_splitting_matches_tiktoken_for_assigned_code_points():
    codec, reference = both()
    code_points = [
        code_point
        for code_point in range(0x34000)
        if unicodedata.category(chr(code_point)) not in ("Cn", "Cs")
    ]
    texts = [
        "".join(
            f"{chr(code_point)}'s" for code_point in code_points[start : start + 64]
        )
        for start in range(0, len(code_points), 64)
    ]
    actual_ids = codec.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, actual_ids)
        if ids != reference.encode_ordinary(text)
    ] == []


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=12),
    st.text("ab", min_size=1, max_size=30),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, piece):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    content = b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank)
        for rank, token in enumerate(vocabulary)
    )
    assert BytePairCodec(content).encode_piece(
        piece.encode()
    ) == build_tiktoken_encoding(content).encode_ordinary(piece)


def test_edge_case_rows_and_very_long_word_round_trip(spark):
    input_rows = [*EDGE_CASE_ROWS, (8, "ab" * 50_000 + "a" * 100_001)]
    ranks_file = resolve_vocabulary_file(queries.BYTE_RANKS)
    encoded_df = encode_documents(create_documents_df(spark, input_rows), ranks_file)
    assert rows(encoded_df) == [
        (doc_id, both()[1].encode_ordinary(text or "")) for doc_id, text in input_rows
    ]
    assert rows(decode_documents(encoded_df, ranks_file)) == [
        (doc_id, (text or "").encode()) for doc_id, text in input_rows
    ]


@pytest.mark.parametrize(
    "text", ["-" * 50_000, "to be or " * 20_000], ids=["one piece", "many pieces"]
)
def test_encoding_long_text_uses_bounded_python_memory(text, monkeypatch):
    monkeypatch.setattr(byte_bpe, "PIECES_AT_ONCE", 1000)
    codec = BytePairCodec(resolve_vocabulary_file(queries.BYTE_RANKS).read_bytes())
    reference = both()[1]
    codec.encode(pa.array([text[:1000]]))
    tracemalloc.start()
    ids = codec.encode(pa.array([text]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ids.to_pylist() == [reference.encode_ordinary(text)]
    assert peak_bytes < 16 * len(text)


def test_handles_unknown_token_ids_and_empty_input(spark):
    ranks_file = resolve_vocabulary_file(queries.BYTE_RANKS)
    invalid_df = spark.sql(
        "SELECT * FROM VALUES (1, array(-5, NULL, 99999)), (2, NULL) AS rows(doc_id, ids)"
    )
    assert rows(decode_documents(invalid_df, ranks_file)) == [
        (1, "�".encode() * 3),
        (2, b""),
    ]
    assert encode_documents(create_documents_df(spark, []), ranks_file).isEmpty()


def test_round_trip_query_matches_tiktoken(spark, data_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = both()[1].encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(value.encode()).hexdigest()
                for value in (",".join(map(str, ids)), text)
            ),
        )

    assert_same_rows(
        queries.byte_bpe_round_trip(spark, data_dir),
        [build_expected_row(*row) for row in read_texts(data_dir)],
    )
