from __future__ import annotations

import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from changetide.llm.packing import assemble_sequences
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    generate_text,
    generate_words,
)
from tests.llm.test_packing import compute_expected_chunks


def write_corpus(spark, corpus_dir: Path, input_rows, labels: dict) -> str:
    create_documents_df(spark, input_rows).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    columns = {
        "doc_id": pa.array(list(labels), pa.int64()),
        "quality": pa.array(list(labels.values()), pa.int32()),
    }
    pq.write_table(pa.table(columns), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def read_stage_doc_ids(output_dir: str) -> list[list]:
    return [
        pq.read_table(f"{output_dir}/{name}")["doc_id"].to_pylist()
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, out):
    good_rows = [(n, generate_text(n, 100)) for n in range(30)]
    # The junk text and the password are synthetic test data.
    junk_rows = [(n, generate_text(n).replace(" ", "### ")) for n in range(30, 45)]
    extra_rows = [
        (50, generate_text(1, 100).replace(" ", "  ", 1)),
        (51, replace_words(generate_words(2, 100), 0, 1)),
    ]
    extra_rows += [(52, f"{generate_text(52, 100)} password=kjwqpzmvhtrd")]
    labels = {n: int(n < 30) for n in range(40)}
    data_dir = write_corpus(spark, tmp_path, good_rows + junk_rows + extra_rows, labels)

    packed_df = corpus_pipeline.run(spark, data_dir, out)
    assert [sorted(set(ids) ^ set(range(30))) for ids in read_stage_doc_ids(out)] == [
        [50, 51, 52],
        [51, 52],
        [52],
        [52],
        [52],
    ]
    redacted = pq.read_table(f"{out}/secret_scan", filters=[("doc_id", "=", 52)])
    assert redacted.column_names == [*DOCUMENT_SCHEMA.names, *CONFLICTING_COLUMNS]
    assert_same_rows(
        redacted.select(["text", "n_chars"]),
        [(text := f"{generate_text(52, 100)} [SECRET]", len(text))],
    )

    files = sorted(Path(out).rglob("*"))
    assert_same_rows(corpus_pipeline.run(spark, data_dir, out), packed_df)
    assert sorted(Path(out).rglob("*")) == files


def test_edge_case_rows_pass_through_every_stage(spark, tmp_path, out):
    corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, EDGE_CASE_ROWS, {1: None}), out
    )
    all_ids, *deduplicated_ids_by_stage, packed_ids = read_stage_doc_ids(out)
    assert len(all_ids) == len(EDGE_CASE_ROWS)
    for ids in deduplicated_ids_by_stage:
        assert sorted(ids, key=str) == sorted([1, 3, 4, 5, -6, None, 7, 2**40], key=str)
    assert (
        set(packed_ids) == set(deduplicated_ids_by_stage[-1])
        and packed_ids.count(2**40) > 100
    )


def test_packing_stage_retains_token_ids(spark, tmp_path):
    input_rows = [(1, generate_text(1, 3000)), (2, generate_text(2, 100)), (3, None)]
    packed_df = corpus_pipeline.pack_sequences(
        spark, create_documents_df(spark, input_rows), str(tmp_path)
    )
    sequences = dict(rows(assemble_sequences(packed_df).select("sequence_id", "ids")))
    expected = [
        (*chunk, zlib.crc32(chunk[-1])) for chunk in compute_expected_chunks(input_rows)
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    for sequence_id, offset, ids in rows(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], {}))
    assert packed_df.isEmpty() and {"doc_id", "sequence_id", "offset"} <= set(
        packed_df.columns
    )
