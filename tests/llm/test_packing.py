from __future__ import annotations

import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, lit, sort_array
from tokenizers import Tokenizer

from changetide.llm import queries
from changetide.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_lengths,
)
from changetide.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from changetide.llm.tokenization import resolve_vocabulary_file
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, read_texts


def compute_optimal_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum number of bins, using dynamic programming over all subsets of ``lengths``."""

    @cache
    def solve_subset(mask: int) -> tuple[int, int]:
        candidates = []
        for i, length in enumerate(lengths):
            if mask >> i & 1:
                num_bins, used = solve_subset(mask ^ 1 << i)
                candidates.append(
                    (num_bins, used + length)
                    if used + length <= capacity
                    else (num_bins + 1, length)
                )
        return min(candidates, default=(0, capacity))

    return solve_subset(2 ** len(lengths) - 1)[0]


def compute_expected_chunks(input_rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_file(queries.WORD_TOKENIZER))
    )
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in input_rows], add_special_tokens=False
    )
    return [
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start : start + 2048]),
            ids[start : start + 2048].tobytes(),
        )
        for (doc_id, _), ids in zip(
            input_rows, (np.array([*encoding.ids, 0], "<u4") for encoding in encodings)
        )
        for start in range(0, len(ids), 2048)
    ]


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    sequences = defaultdict(list)
    for sequence_id, offset, length in rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30) | st.integers(6, 16), max_size=10))
def test_small_problems_are_solved_optimally(lengths):
    bins = pack_lengths(lengths, 30)
    assert sorted(chain(*bins)) == sorted(lengths) and all(
        sum(bin_lengths) <= 30 for bin_lengths in bins
    )
    assert (
        bin_count_lower_bound(lengths, 30)
        <= len(bins)
        == compute_optimal_bin_count(lengths, 30)
    )


def test_bin_completion_outperforms_best_fit_on_triplets():
    rng = random.Random(0)
    pairs = [(rng.randint(700, 900), rng.randint(520, 620)) for _ in range(1000)]
    lengths = [length for pair in pairs for length in (*pair, 2048 - sum(pair))]
    assert (
        len(best_fit_decreasing(lengths, 2048)) > 1100
        and 1000 <= len(pack_lengths(lengths, 2048)) < 1030
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    packed_df = pack_pieces(
        split_into_pieces(
            create_documents_df(spark, EDGE_CASE_ROWS),
            resolve_vocabulary_file(queries.WORD_TOKENIZER),
            end_id=0,
        )
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"), compute_expected_chunks(EDGE_CASE_ROWS)
    )
    sequences = dict(rows(assemble_sequences(packed_df).select("sequence_id", "ids")))
    assert len(sequences) == validate_and_count_sequences(packed_df, 2048)
    for sequence_id, offset, ids in rows(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_duplicate_rows_are_split_and_invalid_lengths_are_unassigned(spark):
    length_expr = "CASE WHEN id < 600 THEN 5 WHEN id = 600 THEN NULL WHEN id = 601 THEN 101 ELSE id % 100 + 1 END AS length"
    chunks_df = spark.range(1000).selectExpr(
        length_expr, "'old' AS sequence_id", "if(id < 600, 0, id) AS pool"
    )
    packed_df = pack_pieces(chunks_df, capacity=100, pool_pieces=100)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"), chunks_df.drop("sequence_id")
    )
    assert_same_rows(
        packed_df.filter("sequence_id IS NULL").select("length", "offset"),
        [(None, None), (101, None)],
    )
    assert validate_and_count_sequences(packed_df.dropna(), 100) < 280


@pytest.mark.parametrize("capacity", [100, 101])
def test_partial_sequences_are_merged_across_pools(spark, capacity):
    chunks_df = spark.range(2000).withColumn("length", lit(10))
    packed_df = pack_pieces(chunks_df, capacity, pool_pieces=200)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), chunks_df)
    assert validate_and_count_sequences(packed_df, capacity) == 200


def test_sequence_membership_is_independent_of_partitioning(spark):
    def get_sequence_members(num_partitions: int):
        packed_df = pack_pieces(
            spark.range(0, 500, 1, num_partitions).withColumn(
                "length", col("id") % 61 + 1
            ),
            64,
            100,
        )
        return (
            packed_df.groupBy("sequence_id")
            .agg(sort_array(collect_list("id")))
            .drop("sequence_id")
        )

    assert_same_rows(get_sequence_members(2), get_sequence_members(7))


def test_empty_input_returns_no_rows(spark):
    chunks_df = split_into_pieces(
        create_documents_df(spark, []),
        resolve_vocabulary_file(queries.WORD_TOKENIZER),
        end_id=0,
    )
    assert assemble_sequences(pack_pieces(chunks_df)).isEmpty()


def test_query_packs_reference_ids_within_one_sequence_of_lower_bound(spark, data_dir):
    packed_df = queries.packed_sequences(spark, data_dir)
    expected = compute_expected_chunks(read_texts(data_dir))
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*row[:4], zlib.crc32(row[4])) for row in expected],
    )
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= bin_count_lower_bound([row[3] for row in expected], 2048) + 1
    )
