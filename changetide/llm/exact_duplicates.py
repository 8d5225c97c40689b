"""Exact deduplication by comparing manifests of content-defined chunks.

Each text is split into chunks, and its manifest (the ``recipe`` column) is the ordered list of chunk
ids. A chunk id is the chunk's digest, verified against the bytes of all chunks with that digest;
hash collisions are disambiguated by a variant number. Equal manifests therefore guarantee equal texts.

Whole documents are never shuffled. Each task's distinct chunks are shuffled once for verification.
After that only manifests are shuffled, and they are about 1/70 the size of the text.
"""

from __future__ import annotations

import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from changetide.llm.arrays import to_binary_array, to_list_array, flatten_bytes
from changetide.llm.chunking import find_chunk_boundaries, collapse_whitespace
from changetide.llm.corpus import select_key_and_text, deduplicate_by_row_key
from changetide.llm.steps import stored
from changetide.llm.tasks import map_column
from changetide.operators.joins import null_safe_join

DIGEST_BYTES = 16

_CHUNKS_SCHEMA = "chunks array<struct<digest binary, content binary>>"


def exact_duplicate_groups(
    docs: DataFrame, digest_bytes: int = DIGEST_BYTES
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256, n_chunks, row_key`` for every input row.

    Texts are compared after collapsing each run of ASCII whitespace to one space, without trimming.
    ``text_sha256`` is the digest of this normalized text. The smallest id in each group is kept.
    ``digest_bytes`` (1 to 16) affects only performance, never the result.

    Null and empty texts form one group, and long texts are not truncated. A null id is kept only if
    its group has no other id. Duplicate rows all count toward ``group_size`` and get the same
    result. Other columns are ignored, and empty input yields empty output.
    """
    manifests = build_chunk_manifests(docs, digest_bytes)
    groups = manifests.groupBy("recipe").agg(
        F.min("row_key").alias("first"), count("*").alias("rows")
    )
    canonical_key = coalesce("first", "row_key")
    return null_safe_join(
        manifests, groups.filter(col("rows") > 1), ["recipe"], "left"
    ).select(
        "row_key.doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        coalesce("rows", lit(1)).alias("group_size"),
        (canonical_key == col("row_key")).alias("kept"),
        "text_sha256",
        size("recipe.digests").alias("n_chunks"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per exact-duplicate group, with all columns unchanged. Identical rows are also deduplicated."""
    return deduplicate_by_row_key(docs, exact_duplicate_groups(docs).filter("kept"))


def build_chunk_manifests(
    docs: DataFrame, digest_bytes: int = DIGEST_BYTES
) -> DataFrame:
    """Return a materialized table of ``row_key, text_sha256, recipe``, with one row per input row.

    ``recipe`` is the manifest: the ordered chunk ``digests``, plus the ``variants`` of chunks whose
    digests collide. Usually there are no collisions, in which case Spark skips the scan for variants.
    """
    texts = select_key_and_text(docs)
    chunked = map_column(
        texts, "text", partial(_chunk_texts, digest_bytes), _CHUNKS_SCHEMA
    )
    chunks = chunked.select("row_key", posexplode("chunks")).select(
        "row_key", "pos", "col.*"
    )

    contents = chunks.groupBy("digest").agg(
        sort_array(collect_set("content")).alias("contents")
    )
    collisions = stored(contents.filter(size("contents") > 1), "ambiguous-digests")
    variant = struct("pos", array_position("contents", col("content")).alias("variant"))
    variants = (
        null_safe_join(chunks, collisions, ["digest"])
        .groupBy("row_key")
        .agg(sort_array(collect_set(variant)).alias("variants"))
    )

    digests = map_column(
        texts,
        "text",
        partial(_summaries, digest_bytes),
        "text_sha256 string, digests array<binary>",
    )
    manifests = null_safe_join(digests, variants, ["row_key"], "left")
    return stored(
        manifests.select(
            "row_key", "text_sha256", struct("digests", "variants").alias("recipe")
        ),
        "recipes",
    )


def _chunk_texts(digest_bytes: int, texts: pa.Array) -> list[pa.Array]:
    data, offsets = collapse_whitespace(*flatten_bytes(texts))
    chunk_offsets, text_offsets = find_chunk_boundaries(data, offsets)
    fields = [
        _hash_chunks(data, chunk_offsets, digest_bytes),
        to_binary_array(data, chunk_offsets),
    ]
    return [
        to_list_array(
            pa.StructArray.from_arrays(fields, ["digest", "content"]), text_offsets
        )
    ]


def _summaries(digest_bytes: int, texts: pa.Array) -> list:
    data, offsets = collapse_whitespace(*flatten_bytes(texts))
    chunk_offsets, text_offsets = find_chunk_boundaries(data, offsets)
    checksums = [
        hashlib.sha256(data[start:end]).hexdigest() for start, end in pairwise(offsets)
    ]
    return [
        checksums,
        to_list_array(_hash_chunks(data, chunk_offsets, digest_bytes), text_offsets),
    ]


def _hash_chunks(data: np.ndarray, offsets: list[int], digest_bytes: int) -> pa.Array:
    view = memoryview(data)
    return pa.array(
        [
            xxhash.xxh3_128_digest(view[a:b])[:digest_bytes]
            for a, b in pairwise(offsets)
        ],
        pa.binary(),
    )
