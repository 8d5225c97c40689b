from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import pairwise

import duckdb
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from changetide.llm import queries
from changetide.llm.arrays import flatten_bytes
from changetide.llm.chunking import (
    MAX_CHUNK_BYTES,
    MIN_CHUNK_BYTES,
    find_chunk_boundaries,
    collapse_whitespace,
)
from changetide.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    min_doc_id,
)


def normalize_whitespace(text: str | None) -> bytes:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()


def chunk_texts(*texts: str) -> list[list[bytes]]:
    data, text_offsets = collapse_whitespace(
        *flatten_bytes(pa.array(texts, pa.string()))
    )
    chunk_offsets, text_chunk_bounds = find_chunk_boundaries(data, text_offsets)
    chunks = [data[start:end].tobytes() for start, end in pairwise(chunk_offsets)]
    return [chunks[start:end] for start, end in pairwise(text_chunk_bounds)]


def assert_grouped_by_text(actual_df, input_rows) -> None:
    groups = defaultdict(list)
    for doc_id, text in input_rows:
        groups[normalize_whitespace(text)].append(doc_id)
    expected = [
        (
            doc_id,
            min_doc_id(ids),
            len(ids),
            doc_id == min_doc_id(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]
    assert_same_rows(
        actual_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256"),
        expected,
    )


@settings(database=None, deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c aé", max_size=12), max_size=5))
def test_chunks_concatenate_to_normalized_text(texts):
    assert [b"".join(chunks) for chunks in chunk_texts(*texts)] == [
        normalize_whitespace(text) for text in texts
    ]


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(1, 10_000)
    original_chunks, edited_chunks, uniform_chunks = chunk_texts(
        text, f"a new beginning {text}", "x" * 30_000
    )
    assert (
        len(original_chunks) > 30
        and len(set(original_chunks) - set(edited_chunks)) <= 2
    )
    assert all(
        MIN_CHUNK_BYTES <= len(chunk) <= MAX_CHUNK_BYTES
        for chunk in original_chunks[:-1] + uniform_chunks[:-1]
    )


def test_groups_edge_case_rows_by_normalized_text(spark):
    input_rows = [
        *EDGE_CASE_ROWS,
        (8, "Two\n\twords"),
        (9, "Two words "),
        (10, "two words"),
        (11, f"{LONG_TEXT}."),
    ]
    assert_grouped_by_text(
        exact_duplicate_groups(create_documents_df(spark, input_rows)), input_rows
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark):
    input_rows = [(doc_id, generate_text(doc_id % 400, 3)) for doc_id in range(500)] + [
        (500, LONG_TEXT),
        (501, LONG_TEXT),
    ]
    assert_grouped_by_text(
        exact_duplicate_groups(create_documents_df(spark, input_rows), digest_bytes=1),
        input_rows,
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    assert_same_rows(
        drop_exact_duplicates(docs), [rows(docs)[i] for i in (0, 2, 3, 5, 7, 9, 11, 12)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_duplicates(spark, data_dir), expected)
