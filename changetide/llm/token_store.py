"""Compressed binary storage for token ids, with random access by document.

Each document is a separate zstandard frame. Short frames compress poorly on their own, so all
frames share a dictionary trained on serialised token id arrays. A store is a folder containing:

``shards/*.zst``    Concatenated frames in ascending ``doc_id`` order, each holding little-endian unsigned ids.
``index/``          Parquet: each document's file, byte offset, size, token count and token offset in its partition.
``parts/``          Parquet: the starting token offset of each partition (one task's range of documents).
``dictionary.bin``  The shared dictionary; empty if the corpus was too small to train one.
``store.json``      The dictionary's SHA-256, the id width in bytes and the end token id. Written last.

Each task attempt writes a uniquely named file, and only files listed in the index, which Spark
commits, belong to the store. A lost executor therefore leaves at most an orphaned file that is never read.
Tasks access the files through ``pyarrow.fs``, so a store may be on a mounted disk, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from changetide.llm.arrays import to_binary_array, lengths_to_offsets
from changetide.llm.corpus import bounded_sample, select_id_and_text
from changetide.llm.tasks import BATCH_BYTES, ship_package, split_batches
from changetide.llm.tokenization import text_encoder
from changetide.storage.folders import Folder

DICTIONARY_BYTES = 110 * 2**10
SAMPLE_DOCUMENTS = 1000
SHORT_DOCUMENT_BYTES = 8 * 2**10
COMPRESSION_LEVEL = 3

_INDEX_SCHEMA = "doc_id long, part long, file string, offset long, size long, n_tokens long, start_in_part long"


@dataclass(frozen=True)
class _Encoding:
    """Settings for tokenizing texts and serialising their token ids."""

    tokenizer: str
    end_id: int
    id_bytes: int

    def serialise(self, texts: pa.Array) -> list[bytes]:
        ids, offsets = text_encoder(self.tokenizer).encode(texts, self.end_id)
        ids = ids.astype(f"<u{self.id_bytes}")
        return [ids[start:end].tobytes() for start, end in pairwise(offsets)]


class TokenStore:
    """A write-once store of tokenized documents."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        ship_package(spark)

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str | Path,
        end_id: int,
        sample_documents: int = SAMPLE_DOCUMENTS,
    ) -> TokenStore:
        """Write each text's token ids followed by ``end_id``, sorted by ``doc_id``. The folder must be new or empty.

        The dictionary is trained on at most ``sample_documents`` short texts and only affects file size.
        Null or empty texts are stored as just the end token, and long texts still use a single frame.
        Null document ids sort last, ties are broken by text hash, and duplicate rows are preserved.
        Extra columns are ignored, and empty input produces an empty store.
        """
        if self.folder.names():
            raise FileExistsError(f"{self.folder.path} is not empty")
        tokenizer_json = Path(tokenizer_file).read_text("utf-8")
        encoding = _Encoding(
            tokenizer_json,
            end_id,
            2 if max(text_encoder(tokenizer_json).largest_id, end_id) < 2**16 else 4,
        )
        texts_df = select_id_and_text(docs)
        dictionary = _train_dictionary(texts_df, encoding, sample_documents)

        # The row id only breaks ties between identical rows, so that duplicates can be spread across partitions.
        sort_keys = [col("doc_id").asc_nulls_last(), "text_hash", "row"]
        keyed_df = texts_df.withColumns(
            {"text_hash": xxhash64("text"), "row": monotonically_increasing_id()}
        )
        shards = self.folder / "shards"
        shards.create()
        index_df = keyed_df.orderBy(*sort_keys).mapInArrow(
            partial(_write_shard, shards.path, encoding, dictionary), _INDEX_SCHEMA
        )
        index_df.write.parquet((self.folder / "index").path)

        # The unpartitioned window is safe because it only has one row per write task.
        totals_df = (
            self._local_index().groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
        )
        partition_start = F.sum("n_tokens").over(Window.orderBy("part")) - col(
            "n_tokens"
        )
        totals_df.select("part", partition_start.alias("part_start")).write.parquet(
            (self.folder / "parts").path
        )

        (self.folder / "dictionary.bin").write_bytes(dictionary)
        metadata = {
            "dictionary_sha256": _sha256(dictionary),
            "id_bytes": encoding.id_bytes,
            "end_id": end_id,
        }
        (self.folder / "store.json").write_bytes(json.dumps(metadata).encode())
        return self

    def index(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, file, offset, size``, where ``start`` is the global token offset."""
        partitions_df = self.spark.read.parquet((self.folder / "parts").path)
        start = (col("part_start") + col("start_in_part")).alias("start")
        return (
            self._local_index()
            .join(partitions_df, "part")
            .select("doc_id", start, "n_tokens", "file", "offset", "size")
        )

    def read(self, where: Column | None = None) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids``, with token ids as little-endian unsigned 32-bit integers.

        ``where`` is a predicate on the ``index``; only matching frames are fetched. A dictionary
        checksum mismatch or a corrupt frame raises an error.
        """
        metadata = json.loads((self.folder / "store.json").read_bytes())
        dictionary = (self.folder / "dictionary.bin").read_bytes()
        if _sha256(dictionary) != metadata["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary in {self.folder.path} is not the one that its frames were made with"
            )
        index_df = self.index() if where is None else self.index().filter(where)
        read_frames = partial(
            _read_frames,
            (self.folder / "shards").path,
            metadata["id_bytes"],
            dictionary,
        )
        sorted_df = index_df.sortWithinPartitions("file", "offset")
        return sorted_df.mapInArrow(
            read_frames, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _local_index(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(
            (self.folder / "index").path
        )


def _train_dictionary(
    texts_df: DataFrame, encoding: _Encoding, sample_documents: int
) -> bytes:
    short_texts_df = texts_df.filter(octet_length("text") <= SHORT_DOCUMENT_BYTES)
    sample = bounded_sample(
        short_texts_df, sample_documents, "doc_id", "text"
    ).collect()
    payloads = encoding.serialise(pa.array([row.text for row in sample], pa.string()))
    try:
        size = min(DICTIONARY_BYTES, sum(map(len, payloads)) // 10)
        return zstandard.train_dictionary(
            size, payloads, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_shard(
    folder: str,
    encoding: _Encoding,
    dictionary: bytes,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition's frames to a new shard file and yield their index rows."""
    batches = split_batches(batches, "text")
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"{partition_id:07d}-{uuid.uuid4().hex}.zst"
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, _load_zstd_dictionary(dictionary), write_checksum=True
    )
    file_system, root = _resolve_filesystem(folder)
    byte_offset = token_offset = 0
    with file_system.open_output_stream(
        f"{root}/{file_name}", compression=None
    ) as file:
        for batch in chain([first_batch], batches):
            payloads = encoding.serialise(batch["text"])
            frames = [compressor.compress(payload) for payload in payloads]
            file.write(b"".join(frames))
            byte_offsets = byte_offset + lengths_to_offsets(
                [len(frame) for frame in frames]
            )
            token_offsets = token_offset + lengths_to_offsets(
                [len(payload) // encoding.id_bytes for payload in payloads]
            )
            byte_offset, token_offset = byte_offsets[-1], token_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(frames), partition_id),
                    "file": [file_name] * len(frames),
                    "offset": byte_offsets[:-1],
                    "size": np.diff(byte_offsets),
                    "n_tokens": np.diff(token_offsets),
                    "start_in_part": token_offsets[:-1],
                }
            )


def _read_frames(
    folder: str, id_bytes: int, dictionary: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch and decompress the frames referenced by sorted index rows, with one read per contiguous run."""
    decompressor = zstandard.ZstdDecompressor(_load_zstd_dictionary(dictionary))
    file_system, root = _resolve_filesystem(folder)
    for file_name, runs in groupby(
        chain.from_iterable(map(_iter_index_runs, batches)), itemgetter(0)
    ):
        with file_system.open_input_file(f"{root}/{file_name}") as file:
            for _, run in runs:
                byte_offsets = lengths_to_offsets(run["size"].to_numpy())
                data = file.read_at(byte_offsets[-1], run["offset"][0].as_py())
                payloads = [
                    decompressor.decompress(data[start:end])
                    for start, end in pairwise(byte_offsets)
                ]
                token_counts = np.array(
                    [len(payload) // id_bytes for payload in payloads]
                )
                ids = to_binary_array(
                    np.frombuffer(b"".join(payloads), f"<u{id_bytes}").astype("<u4"),
                    lengths_to_offsets(token_counts),
                )
                yield pa.record_batch(
                    {
                        "doc_id": run["doc_id"],
                        "start": run["start"],
                        "n_tokens": token_counts,
                        "ids": ids,
                    }
                )


def _iter_index_runs(index: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split index rows into contiguous runs at file changes, gaps between frames and every ``BATCH_BYTES`` of ids."""
    files = index["file"].to_numpy(zero_copy_only=False)
    offsets = index["offset"].to_numpy()
    sizes = index["size"].to_numpy()
    batch_ids = np.cumsum(index["n_tokens"].to_numpy()) * 4 // BATCH_BYTES
    is_boundary = (
        (files[1:] != files[:-1])
        | (offsets[1:] != (offsets + sizes)[:-1])
        | (batch_ids[1:] != batch_ids[:-1])
    )
    for start, end in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(index)]):
        yield files[start], index.slice(start, end - start)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(
            path.removeprefix("file://").removeprefix("file:")
        )
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _load_zstd_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()
