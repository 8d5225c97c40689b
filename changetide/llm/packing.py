"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Pieces are hash-partitioned into pools of bounded size, so every pool follows the corpus's length
distribution, and each pool is packed by ``bin_completion`` in its own task. Partially filled
sequences are then regrouped by fill level and repacked, until they all fit in one pool or a pass
no longer reduces the sequence count. These passes shuffle only lengths, not token ids.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from changetide.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from changetide.llm.bin_completion import pack_lengths
from changetide.llm.corpus import select_id_and_text
from changetide.llm.steps import stored
from changetide.llm.tasks import map_column, ship_package
from changetide.llm.tokenization import text_encoder
from changetide.operators.joins import null_safe_join

CAPACITY = 2048
PIECES_PER_POOL = 20_000

_PIECES_SCHEMA = "pieces array<struct<piece int, start long, length long, ids binary>>"
_PLACEMENT_SCHEMA = "row long, length long, lot long, sequence_id long, offset long, sequence_lot long, filled long"


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str | Path, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split every ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``. ``ids`` holds little-endian unsigned 32-bit integers,
    and ``start`` is the piece's token offset in the document. A null or empty text yields one piece
    containing only ``end_id``. Every row yields its own pieces, including duplicate rows and rows with
    a null id. Other columns are ignored, and empty input yields empty output.
    """
    split_fn = partial(
        _tokenize_and_split, Path(tokenizer_file).read_text("utf-8"), end_id, capacity
    )
    return map_column(
        select_id_and_text(docs), "text", split_fn, _PIECES_SCHEMA
    ).select("doc_id", inline("pieces"))


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, pool_pieces: int = PIECES_PER_POOL
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Packing is based on ``length``; other columns pass through, except that existing ``sequence_id`` and
    ``offset`` columns are replaced. A piece whose length is null or outside 1 to ``capacity`` gets
    nulls for both. Duplicate rows are placed individually, and empty input yields empty output. Which
    pieces share a sequence depends on their values, not their partitioning, unless duplicates of one
    row overflow a pool. Sequence ids are unique but arbitrary.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    keyed_pieces = stored(
        pieces.select(
            struct("*").alias("piece"),
            when(col("length").between(1, capacity), col("length"))
            .otherwise(0)
            .cast("long")
            .alias("length"),
            xxhash64("*").alias("lot"),
            monotonically_increasing_id().alias("row"),
        ),
        "pieces",
    )
    placements = _plan_packing(
        keyed_pieces.drop("piece").filter(col("length") > 0), capacity, pool_pieces
    )
    return keyed_pieces.join(placements, "row", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build ``sequence_id, n_tokens, ids, doc_ids, offsets`` from packed pieces, which must include ``ids``.

    ``offsets`` marks the document boundaries for attention masking.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id")
    return sequences.agg(F.sum("length").alias("n_tokens"), sorted_pieces).select(
        "sequence_id",
        "n_tokens",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _tokenize_and_split(
    tokenizer: str, end_id: int, capacity: int, texts: pa.Array
) -> list[pa.Array]:
    ids, offsets = text_encoder(tokenizer).encode(texts, end_id)
    piece_counts = -(-np.diff(offsets) // capacity)
    text_offsets = lengths_to_offsets(piece_counts)
    piece_indices = np.arange(text_offsets[-1]) - np.repeat(
        text_offsets[:-1], piece_counts
    )
    piece_offsets = np.append(
        np.repeat(offsets[:-1], piece_counts) + piece_indices * capacity, len(ids)
    )
    fields = [
        piece_indices.astype(np.int32),
        piece_indices * capacity,
        np.diff(piece_offsets),
        to_binary_array(ids, piece_offsets),
    ]
    return [
        to_list_array(
            pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids"]),
            text_offsets,
        )
    ]


def _plan_packing(pieces: DataFrame, capacity: int, pool_pieces: int) -> DataFrame:
    """Return ``row, sequence_id, offset`` for pieces of valid length. Each piece starts in its own sequence."""
    n_pools = max(1, -(-pieces.count() // pool_pieces))
    singletons = pieces.selectExpr(
        "*",
        "row AS sequence_id",
        "0L AS offset",
        "lot AS sequence_lot",
        "length AS filled",
    )
    placements = _pack_pools(
        singletons.withColumn("pool", pmod("lot", lit(n_pools))), capacity, pool_pieces
    )
    completed, prev_free_space = [], None
    while n_pools > 1:
        underfilled = placements.filter(col("filled") < capacity)
        counts = count("*").alias("pieces"), count_if(col("offset") == 0).alias(
            "sequences"
        )
        fill_histogram = (
            underfilled.groupBy("filled").agg(*counts).toArrow().sort_by("filled")
        )
        free_space = (capacity - fill_histogram["filled"].to_numpy()) @ fill_histogram[
            "sequences"
        ].to_numpy()
        if free_space < capacity or free_space == prev_free_space:
            break
        # Range-partition sequences into pools by fill level, breaking ties by hash.
        offsets = lengths_to_offsets(fill_histogram["pieces"].to_numpy())
        fill_offsets = pieces.sparkSession.createDataFrame(
            fill_histogram.append_column("ahead", pa.array(offsets[:-1]))
        )
        pool = floor(
            (col("ahead") + pmod(xxhash64("sequence_lot"), "pieces")) / pool_pieces
        )
        completed.append(placements.filter(col("filled") == capacity))
        placements = _pack_pools(
            underfilled.join(broadcast(fill_offsets), "filled").withColumn(
                "pool", pool
            ),
            capacity,
            pool_pieces,
        )
        n_pools = -(-offsets[-1] // pool_pieces)
        prev_free_space = free_space
    return reduce(DataFrame.unionByName, completed, placements).select(
        "row", "sequence_id", "offset"
    )


def _pack_pools(pooled: DataFrame, capacity: int, pool_pieces: int) -> DataFrame:
    """Repack each ``pool`` of whole sequences. Pools skewed by duplicate rows are split by a salt (``lane``)."""
    skewed_pools = (
        pooled.groupBy("pool")
        .agg(ceil(count("*") / pool_pieces).alias("lanes"))
        .filter(col("lanes") > 2)
    )
    placements = (
        null_safe_join(pooled, stored(skewed_pools, "overfull-pools"), ["pool"], "left")
        .withColumn("lane", pmod(xxhash64("sequence_id"), coalesce("lanes", lit(1))))
        .groupBy("pool", "lane")
        .applyInArrow(lambda pool: _pack_single_pool(pool, capacity), _PLACEMENT_SCHEMA)
    )
    return stored(placements, "places")


def _pack_single_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack a pool's lengths, then assign pieces to slots of matching length in hash (``lot``) order.

    The existing placement is kept unless repacking reduces the sequence count.
    """
    lengths, hashes, row_ids = (
        pool[name].to_numpy() for name in ("length", "lot", "row")
    )
    bins = pack_lengths(lengths.tolist(), capacity)
    if len(bins) >= len(pool["sequence_id"].unique()):
        return pool.select(
            ["row", "length", "lot", "sequence_id", "offset", "sequence_lot", "filled"]
        )

    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    slot_to_piece = np.empty(len(slot_lengths), np.int64)
    slot_to_piece[np.argsort(slot_lengths, kind="stable")] = np.lexsort(
        (row_ids, hashes, lengths)
    )
    bin_sizes = np.fromiter(map(len, bins), np.int64)
    bin_offsets = lengths_to_offsets(bin_sizes)
    token_offsets = lengths_to_offsets(slot_lengths)
    bin_starts = np.repeat(bin_offsets[:-1], bin_sizes)
    bin_ends = np.repeat(bin_offsets[1:], bin_sizes)
    return pa.table(
        {
            "row": row_ids[slot_to_piece],
            "length": slot_lengths,
            "lot": hashes[slot_to_piece],
            "sequence_id": row_ids[slot_to_piece[bin_starts]],
            "offset": token_offsets[:-1] - token_offsets[bin_starts],
            "sequence_lot": hashes[slot_to_piece[bin_starts]],
            "filled": token_offsets[bin_ends] - token_offsets[bin_starts],
        }
    )
