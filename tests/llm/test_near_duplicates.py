from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

from changetide.llm import hyperminhash, queries
from changetide.llm.arrays import lengths_to_offsets
from changetide.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    generate_text,
    min_doc_id,
    read_texts,
    generate_words,
)


def get_shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def deduplicate_brute_force(input_rows, threshold_percent: int) -> list[tuple]:
    shingle_sets = [get_shingles(text) for _, text in input_rows]
    groups = [{i} for i in range(len(shingle_sets))]
    for left, right in combinations(range(len(shingle_sets)), 2):
        min_size, max_size = sorted((len(shingle_sets[left]), len(shingle_sets[right])))
        if (
            min_size
            and 100 * min_size >= threshold_percent * max_size
            and groups[left] is not groups[right]
        ):
            intersection_size = len(shingle_sets[left] & shingle_sets[right])
            if 100 * intersection_size >= threshold_percent * (
                min_size + max_size - intersection_size
            ):
                merged = groups[left] | groups[right]
                for member in merged:
                    groups[member] = merged
    group_ids = [
        min_doc_id(input_rows[member][0] for member in group) for group in groups
    ]
    return [
        (doc_id, len(shingles), group_id, doc_id == group_id)
        for (doc_id, _), shingles, group_id in zip(input_rows, shingle_sets, group_ids)
    ]


def sketches(*hash_sets: np.ndarray) -> np.ndarray:
    return hyperminhash.sketch(
        np.concatenate([np.sort(hashes) for hashes in hash_sets]),
        lengths_to_offsets([len(hashes) for hashes in hash_sets]),
    )


@pytest.mark.parametrize("size", [40, 1000, 200_000])
def test_jaccard_estimate_is_accurate_across_set_sizes(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, size * 5 // 4, np.uint64)
    registers = sketches(hashes[:size], hashes[-size:])
    estimates = hyperminhash.estimate_jaccard(
        registers[0], size, registers, np.array([size, size])
    )
    assert estimates == pytest.approx(
        [1, 0.6], abs=3 * hyperminhash.standard_error(0.6)
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = sketches(
        *np.random.default_rng(0).integers(0, 2**64, (300, 5000), np.uint64)
    )
    mean_collisions = np.mean(
        [np.count_nonzero(left == right) for left, right in combinations(registers, 2)]
    )
    assert hyperminhash.expected_collisions(5000, np.array([5000]))[0] == pytest.approx(
        mean_collisions, rel=0.1
    )


def test_empty_registers_do_not_cause_band_key_collisions():
    keys = hyperminhash.band_keys(
        sketches(*np.random.default_rng(0).integers(0, 2**64, (30, 3), np.uint64)), 7
    )
    assert len(np.unique(keys)) == keys.size


def test_grouping_handles_edge_cases_and_threshold_boundary(spark):
    base_words = generate_words(20, 104)
    input_rows = [
        *EDGE_CASE_ROWS,
        (8, "TWO\nWORDS "),
        (9, "ünï cödé"),
        (10, "Ünï cödé"),
        (11, f"{LONG_TEXT} and more"),
        (12, LONG_TEXT[:700_000] + generate_text(8, 40_000)),
        (20, " ".join(base_words)),
        (21, " ".join(base_words[:89])),
        (22, " ".join(base_words[16:])),
        (23, " ".join(base_words[:78])),
    ]
    expected = deduplicate_brute_force(input_rows, 85)
    assert [row[2] for row in expected[-4:]] == [20, 20, 22, 20]
    assert_same_rows(
        near_duplicate_groups(
            create_documents_df(spark, input_rows), SimilarityConfig(85)
        ).drop("row_key"),
        expected,
    )


def test_buckets_split_across_blocks_keep_all_matches(spark):
    base_words = generate_words(1, 200)
    passage = generate_text(2, 120)
    chain_words = generate_words(3, 400)
    texts = [replace_words(base_words, seed, 1 + seed % 5) for seed in range(120)]
    texts += [
        f"{passage} {generate_text(100 + seed, 5 + seed % 30)}" for seed in range(90)
    ]
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)
    ] + [passage] * 40
    input_rows = [(i * 37 % len(texts), text) for i, text in enumerate(texts)]
    groups_df = near_duplicate_groups(
        create_documents_df(spark, input_rows),
        SimilarityConfig(85, block_shingles=8000),
    )
    assert_same_rows(groups_df.drop("row_key"), deduplicate_brute_force(input_rows, 85))


def test_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS[:-1])
    assert_same_rows(
        drop_near_duplicates(docs_df),
        [rows(docs_df)[i] for i in (0, 1, 2, 3, 5, 7, 9, 10, 11)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    assert_same_rows(
        queries.near_duplicates(spark, data_dir),
        deduplicate_brute_force(read_texts(data_dir), 85),
    )
