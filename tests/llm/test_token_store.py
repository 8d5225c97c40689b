from __future__ import annotations

import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from changetide.llm import queries
from changetide.llm.arrays import TokenizedTexts
from changetide.llm.token_store import TokenStore
from changetide.llm.tokenization import (
    TextEncoder,
    WordTokenCache,
    resolve_vocabulary_file,
)
from changetide.session import session_settings
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_texts,
)


def encode_reference_ids(
    texts, tokenizer_name: str = queries.WORD_TOKENIZER, end_id: int = 1
) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_file(tokenizer_name)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, end_id], "<u4") for encoding in encodings]


def write_token_store(spark, input_rows, path: str, end_id: int = 1) -> TokenStore:
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        tokenizer_path = resolve_vocabulary_file(queries.WORD_TOKENIZER)
        return TokenStore(spark, path).write(
            create_documents_df(spark, input_rows), tokenizer_path, end_id
        )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name):
    rng = np.random.default_rng(0)
    alphabet = [*" \t\n\r\x0b\x1c\x85 ́가aeΣİ's1.", "<|endoftext|>"]
    texts = ["".join(rng.choice(alphabet, size)) for size in rng.integers(0, 20, 2000)]
    ids, offsets = TextEncoder(resolve_vocabulary_file(name).read_text("utf-8")).encode(
        pa.array(texts), 1
    )
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [
        expected.tolist() for expected in encode_reference_ids(texts, name)
    ]


def test_full_cache_evicts_entries_without_changing_results():
    cache_misses = []

    def encode_as_bytes(words: list[str]) -> list[list[int]]:
        cache_misses.extend(words)
        return [list(word.encode()) for word in words]

    cache = WordTokenCache(encode_as_bytes, max_bytes=2000)
    for seed in range(20):
        text = f"often {generate_text(seed)}"
        assert (
            bytes(cache.encode(TokenizedTexts.split(pa.array([text])))[0].tolist())
            == text.replace(" ", "").encode()
        )
    assert cache_misses.count("often") == 1 and len(cache_misses) > len(
        set(cache_misses)
    )


def test_edge_case_rows_are_stored_in_order_without_gaps(spark, out):
    actual = rows(
        write_token_store(spark, EDGE_CASE_ROWS, out, end_id=70_000)
        .read()
        .orderBy("start")
    )
    expected = encode_reference_ids([text for _, text in EDGE_CASE_ROWS], end_id=70_000)
    stored = [(doc_id, ids) for doc_id, _, _, ids in actual]
    assert_same_rows(
        stored,
        [(doc_id, ids.tobytes()) for (doc_id, _), ids in zip(EDGE_CASE_ROWS, expected)],
    )
    assert [row[0] for row in actual] == [
        -6,
        1,
        2,
        3,
        4,
        4,
        5,
        5,
        7,
        2**40,
        None,
        None,
        None,
    ]
    assert [row[1] for row in actual] == [0, *accumulate(row[2] for row in actual)][:-1]


def test_short_documents_support_random_access_with_shared_dictionary(spark, out):
    texts = [generate_text(seed, 25) for seed in range(1500)]
    store = write_token_store(spark, list(enumerate(texts)), out)
    expected = encode_reference_ids(texts)
    selected_df = store.read(col("doc_id").isin(5, 7, 1400)).select("doc_id", "ids")
    assert_same_rows(
        selected_df, [(doc_id, expected[doc_id].tobytes()) for doc_id in (5, 7, 1400)]
    )

    entry = store.index().filter("doc_id = 700").first()
    dictionary_path = Path(out, "dictionary.bin")
    frame = Path(out, "shards", entry.file).read_bytes()[
        entry.offset : entry.offset + entry.size
    ]
    decompressed = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary_path.read_bytes())
    ).decompress(frame)
    assert decompressed == expected[700].astype("<u2").tobytes()
    size_without_dictionary = sum(
        len(zstandard.compress(ids.astype("<u2").tobytes())) for ids in expected
    )
    assert (
        sum(file.stat().st_size for file in Path(out, "shards").iterdir())
        < 0.95 * size_without_dictionary
    )

    with pytest.raises(FileExistsError):
        write_token_store(spark, [], out)
    # Deliberately corrupt the dictionary to check that reads reject it.
    dictionary_path.write_bytes(b"another dictionary")
    Path(out, ".dictionary.bin.crc").unlink(missing_ok=True)
    with pytest.raises(ValueError, match="dictionary"):
        store.read()


def test_empty_input_creates_empty_store(spark, out):
    assert write_token_store(spark, [], out).read().isEmpty()


def test_query_matches_reference_token_ids(spark, data_dir):
    doc_ids, texts = zip(*sorted(read_texts(data_dir)))
    reference_ids = encode_reference_ids(texts)
    starts = [0, *accumulate(map(len, reference_ids))]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for doc_id, start, ids in zip(doc_ids, starts, reference_ids)
    ]
    assert_same_rows(queries.token_files(spark, data_dir), expected)
