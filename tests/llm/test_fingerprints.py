from __future__ import annotations

from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from changetide.llm.fingerprints import Fingerprinter, as_hex, fingerprint_documents
from tests.compare import rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    generate_words,
)


def compute_similarities(spark, pairs, fingerprinter=Fingerprinter()) -> list[float]:
    texts_df = spark.createDataFrame(pa.table(list(zip(*pairs)), ["one", "other"]))
    fingerprints_df = texts_df.repartition(1).select(
        *(fingerprinter.of(name).alias(name) for name in texts_df.columns)
    )
    return [
        value
        for (value,) in rows(
            fingerprints_df.select(fingerprinter.likeness("one", "other"))
        )
    ]


def make_half_similar_pair(seed: int, num_shingles: int) -> tuple[str, str]:
    """Return two texts of ``num_shingles`` shingles each that overlap by two thirds (Jaccard similarity 0.5)."""
    words = generate_words(seed, num_shingles * 4 // 3 + 4)
    return " ".join(words[: num_shingles + 4]), " ".join(words[num_shingles // 3 :])


@pytest.mark.parametrize("bits", [1, 4, 16])
def test_similarity_estimate_is_unbiased_regardless_of_empty_bins(spark, bits):
    pairs = [
        make_half_similar_pair(seed, size)
        for size in (3, 60, 1500)
        for seed in range(40)
    ]
    similarities = compute_similarities(spark, pairs, Fingerprinter(bits=bits))
    assert [
        mean(similarities[start : start + 40]) for start in (0, 40, 80)
    ] == pytest.approx([0.5] * 3, abs=0.035)


def test_similarity_of_equal_unrelated_and_long_texts(spark):
    modified_text = LONG_TEXT[: len(LONG_TEXT) * 2 // 3] + generate_text(8, 50_000)
    pairs = [
        (generate_text(1), generate_text(1).replace(" ", "\n ")),
        (generate_text(1), generate_text(2)),
        ("a", "b"),
        ("", "a"),
    ]
    pairs += [(LONG_TEXT, modified_text)]
    similarities = compute_similarities(spark, pairs)
    assert similarities[0] == 1 and similarities[1:] == pytest.approx(
        [0, 0, 0, 0.5], abs=0.1
    )


def test_edge_case_fingerprints_match_iff_words_match(spark):
    fingerprints_df = fingerprint_documents(
        create_documents_df(spark, EDGE_CASE_ROWS).repartition(1)
    )
    ids, fingerprints = zip(
        *rows(fingerprints_df.select("doc_id", as_hex("fingerprint")))
    )
    texts = [(text or "").strip() for _, text in EDGE_CASE_ROWS]
    assert list(ids) == [doc_id for doc_id, _ in EDGE_CASE_ROWS] and {
        len(fp) for fp in fingerprints
    } == {256}
    assert [fingerprints.index(fp) for fp in fingerprints] == [
        texts.index(text) for text in texts
    ]
    assert (
        "Python" not in fingerprints_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_empty_input_and_null_fingerprints(spark):
    assert fingerprint_documents(create_documents_df(spark, [])).isEmpty()
    null_fingerprint = lit(None).cast("array<long>")
    assert rows(
        spark.range(1).select(
            Fingerprinter().likeness(null_fingerprint, null_fingerprint)
        )
    ) == [(None,)]


def test_rejects_fingerprint_size_that_is_not_word_aligned():
    with pytest.raises(ValueError):
        Fingerprinter(bins=8, bits=4)
