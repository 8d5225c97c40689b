"""Near-duplicate detection: HyperMinHash LSH candidates, prefiltered by estimate and verified on full shingle sets.

Documents with equal shingle sets collapse into one node, and nodes that match on a band share a bucket.
Candidate pairs are never materialized. Instead, nodes are grouped into *blocks* of bounded size, where a
task compares only nodes that are not yet connected and returns a spanning forest. There are two passes:

1. Each bucket's most central node is its pivot, and each node is assigned to the pivot it shares the
   most buckets with. A large group is split into blocks with the pivot replicated to each, so a
   duplicate group of any size is connected in linear time.
2. Buckets that still span several components are resolved exactly: nodes outside the pivot's component
   are compared with every other member, block by block. Shingles unique to one component are counted
   first, since a pair with too many of them combined can be pruned.
   This handles two common cases in linear time as well: documents that share only boilerplate,
   and copies that were each edited enough to fall just below the threshold.

Nothing is capped. The cost is superlinear only for a cluster of unlinked documents that consist
almost entirely of each other's shingles.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from changetide.functions.columns import int_div
from changetide.graphs.components import connected_components
from changetide.llm import hyperminhash
from changetide.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
)
from changetide.llm.corpus import select_key_and_text, deduplicate_by_row_key
from changetide.llm.shingles import shingle_sets, split_sets
from changetide.llm.steps import stored, materialize_result
from changetide.llm.tasks import map_column
from changetide.operators.joins import null_safe_join, prefilter_by_keys

# Minimum node weight in shingles, which bounds the number of nodes per block.
_MIN_NODE_WEIGHT = 512
# The first pass is linear at any block size, so it uses smaller blocks to balance load across tasks.
_FIRST_PASS_SPLIT_FACTOR = 16
# A pair is verified unless its estimate is this many standard errors below the threshold.
_PREFILTER_STD_ERRORS = 6
# Number of quantization levels for a node's distance bound (the ``handicap`` column).
_LEVELS = 7


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and tuning parameters for near-duplicate detection."""

    percent: int = 80
    """Documents are linked if the Jaccard similarity of their shingle sets is at least this percentage."""
    shingle_words: int = 5
    miss_rate: float = 1e-5
    """Maximum probability that a pair exactly at the threshold shares no LSH band. Determines the band width."""
    block_shingles: int = 2**20
    """Average number of shingles per block. Affects memory use and task count, not the result."""

    def is_met(self, intersection, union):
        return 100 * intersection >= self.percent * union


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept, row_key`` for every input row.

    Text is split on ASCII whitespace, with A to Z lowercased. Each text is represented by the 64-bit hashes
    of its distinct shingles; a text shorter than ``shingle_words`` is one shingle. ``component_id`` is
    the smallest id in the connected component, and that document is marked ``kept``.

    Null, empty and blank texts have no shingles, match nothing and are kept. Long texts are not
    truncated. A null id is kept only if its component has no other id. Duplicate rows get the same
    result, while different texts with the same id are separate documents. Other columns are
    ignored, and empty input yields empty output.
    """
    return materialize_result(
        docs.sparkSession,
        "near-duplicates",
        lambda: _compute_groups(select_key_and_text(docs), config),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, with all columns unchanged. Identical rows are also deduplicated."""
    return deduplicate_by_row_key(
        docs, near_duplicate_groups(docs, config).filter("kept")
    )


def _compute_groups(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketch_fn = partial(_compute_sketches, config.shingle_words)
    sketches = stored(
        map_column(
            texts, "text", sketch_fn, "n_shingles long, digest binary, registers binary"
        ),
        "sketches",
    )
    grouped = sketches.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "registers"
    )
    nodes = grouped.agg(F.min("row_key").alias("row_key")).withColumn(
        "node", monotonically_increasing_id()
    )
    nodes = stored(nodes, "nodes")

    labelled = _with_component(
        nodes.select("node", "digest", "row_key"),
        _find_components(texts, nodes, config),
    )
    min_keys = labelled.groupBy("component").agg(F.min("row_key").alias("first"))
    min_key_by_digest = null_safe_join(labelled, min_keys, ["component"]).select(
        "digest", "first"
    )
    canonical_key = coalesce("first", "row_key")
    return null_safe_join(sketches, min_key_by_digest, ["digest"], "left").select(
        "row_key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == col("row_key")).alias("kept"),
        "row_key",
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``(node, component)`` rows covering every node that has an edge."""
    members = stored(_build_lsh_buckets(nodes, config), "bucket-members")
    assignments = stored(_assign_first_pass_blocks(members, config), "seats")
    sets = stored(
        _build_shingle_sets(
            texts, nodes.join(assignments, "node", "left_semi"), config
        ),
        "shingle-sets",
    )

    pivots = assignments.select(col("block.pivot").alias("node"), "block")
    block_nodes = (
        assignments.union(pivots)
        .distinct()
        .withColumns({"component": col("node"), "handicap": lit(0)})
    )
    first_pass = _merge_components(block_nodes, sets, config)

    clusters = stored(
        _find_unresolved_clusters(members, _with_component(assignments, first_pass)),
        "crowds",
    )
    second_pass = _merge_components(
        _assign_comparison_blocks(
            _with_distance_bounds(clusters, sets, config), config
        ),
        sets,
        config,
    )
    merged = null_safe_join(
        _with_component(assignments, first_pass),
        second_pass.toDF("component", "merged"),
        ["component"],
        "left",
    )
    return stored(
        merged.select("node", coalesce("merged", "component").alias("component")),
        "components",
    )


def _build_lsh_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(bucket, node, weight, pivot)`` for multi-node buckets. The pivot has the largest total bucket size."""
    band_keys_fn = partial(
        _compute_band_keys,
        hyperminhash.band_width(config.percent / 100, config.miss_rate),
    )
    weight = greatest("n_shingles", lit(_MIN_NODE_WEIGHT)).alias("weight")
    banded = map_column(
        nodes.select("node", weight, "registers"),
        "registers",
        band_keys_fn,
        "buckets array<long>",
    )
    banded = banded.select("node", "weight", explode("buckets").alias("bucket"))

    shared = stored(
        banded.groupBy("bucket").count().filter(col("count") > 1), "shared-buckets"
    )
    members = stored(
        null_safe_join(
            prefilter_by_keys(banded, shared, ["bucket"]), shared, ["bucket"]
        ),
        "members",
    )
    centrality = members.groupBy("node").agg(F.sum("count").alias("company"))
    pivot = max_by("node", struct("company", "node")).alias("pivot")
    return null_safe_join(
        members.drop("count"),
        members.join(centrality, "node").groupBy("bucket").agg(pivot),
        ["bucket"],
    )


def _assign_first_pass_blocks(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign each node to exactly one first-pass block and return ``(node, block)``."""
    pivot_counts = members.groupBy("node", "weight", "pivot").count()
    best_pivots = pivot_counts.groupBy("node", "weight").agg(
        max_by("pivot", struct("count", "pivot")).alias("pivot")
    )
    block_counts = best_pivots.groupBy("pivot").agg(
        _block_count(col("weight") * _FIRST_PASS_SPLIT_FACTOR, config).alias("blocks")
    )
    block = struct("pivot", _node_hash_bucket("blocks").alias("part"))
    return null_safe_join(best_pivots, block_counts, ["pivot"]).select(
        "node", block.alias("block")
    )


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute ``(node, registers, shingles)`` for ``nodes`` only, since shingle sets are larger than texts."""
    nodes = stored(nodes.select("row_key", "node", "registers"), "candidates")
    node_texts = (
        prefilter_by_keys(texts, nodes, ["row_key"])
        .dropDuplicates(["row_key"])
        .join(nodes, "row_key")
        .drop("row_key")
    )
    return map_column(
        node_texts,
        "text",
        partial(_compute_shingles, config.shingle_words),
        "shingles array<long>",
    )


def _find_unresolved_clusters(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return ``(crowd, node, weight, component)`` for buckets that span multiple components and multiple blocks.

    Buckets whose pivots share a component form one cluster, with that component as its id (``crowd``).
    A node is therefore listed once per duplicate group rather than once per band.
    """
    assigned = members.join(assignments.withColumn("block", xxhash64("block")), "node")
    is_unresolved = (F.min("component") != F.max("component")) & (
        F.min("block") != F.max("block")
    )
    cluster_id = F.max(when(col("node") == col("pivot"), col("component")))
    buckets = (
        assigned.groupBy("bucket")
        .agg(when(is_unresolved, cluster_id).alias("crowd"))
        .dropna()
    )
    return (
        null_safe_join(assigned, buckets, ["bucket"])
        .select("crowd", "node", "weight", "component")
        .distinct()
    )


def _with_distance_bounds(
    clusters: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add a distance bound (``handicap``) such that the bounds of two linked nodes sum to at most ``_LEVELS``.

    For nodes in different components, only shingles ``common`` to several components can intersect; the
    rest only enlarge the union. At threshold t, the two nodes' ratios of exclusive to common shingles can
    therefore sum to at most (1 - t) / t. The bound is a node's share of that budget, rounded down.
    """
    nodes = clusters.select("node", "component").distinct().join(sets, "node")
    size = F.size("shingles").cast("long").alias("size")
    shingles = nodes.select(
        "node", "component", size, explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("is_common")
    )
    common_shingles = null_safe_join(
        shingles,
        stored(shingle_flags.filter("is_common"), "common-shingles"),
        ["shingle"],
    )
    counts = common_shingles.groupBy("node", "size").agg(count("*").alias("common"))

    n_exclusive = col("size") - col("common")
    budget = col("common") * max(100 - config.percent, 1)
    distance_bounds = counts.select(
        "node",
        int_div(n_exclusive * config.percent * _LEVELS, budget).alias("handicap"),
    )
    return stored(
        clusters.join(distance_bounds.filter(col("handicap") <= _LEVELS), "node"),
        "handicaps",
    )


def _assign_comparison_blocks(
    clusters: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign second-pass blocks and return ``(block, node, component, handicap)``.

    Each node outside its cluster's pivot component shares a block with every possible match. A small
    cluster is a single block. A large one is grouped by ``inside`` and distance bound, each group is
    hash-partitioned, and each block is a pair of partitions.
    """
    keys = ["crowd", "inside", "handicap"]
    clusters = clusters.withColumn("inside", col("component") == col("crowd"))
    weight = col("weight")
    sizes = clusters.groupBy(*keys).agg(
        F.sum(weight).alias("weight"), _block_count(weight, config).alias("parts")
    )
    # The collected list is small: a cluster has at most two groups per level.
    groups = collect_list(struct("inside", "handicap", "parts")).alias("kinds")
    cluster_groups = sizes.groupBy("crowd").agg(
        groups, (_block_count(weight, config) > 1).alias("large")
    )

    def needs_comparison(group: Column) -> Column:
        return ~(group["inside"] & col("inside")) & (
            group["handicap"] + col("handicap") <= _LEVELS
        )

    candidate_groups = cluster_groups.select("*", inline("kinds")).withColumn(
        "kinds", F.filter("kinds", needs_comparison)
    )
    paired = null_safe_join(clusters, candidate_groups, keys).withColumn(
        "kind", explode("kinds")
    )
    paired = paired.withColumn("part", explode(sequence(lit(0), col("kind.parts") - 1)))
    pair = struct(
        "inside", "handicap", _node_hash_bucket("parts").alias("part")
    ), struct("kind.inside", "kind.handicap", "part")
    block = struct("crowd", when(col("large"), sort_array(array(*pair))).alias("pair"))
    return paired.select(
        block.alias("block"), "node", "component", "handicap"
    ).distinct()


def _merge_components(
    block_nodes: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare nodes within each block. Return ``(node, component)``, mapping input components to merged ones."""
    blocks = null_safe_join(block_nodes, sets, ["node"]).groupBy("block")
    edges = stored(
        blocks.applyInArrow(
            lambda block: _find_spanning_edges(block, config), "a long, b long"
        ),
        "links",
    )
    return (
        edges.toDF("node", "component")
        if edges.isEmpty()
        else stored(connected_components(edges), "merged")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _block_count(weight: Column, config: SimilarityConfig) -> Column:
    return ceil(F.sum(weight) / config.block_shingles)


def _node_hash_bucket(bucket_count_col: str) -> Column:
    return pmod(xxhash64("node"), col(bucket_count_col))


def _compute_sketches(width: int, texts: pa.Array) -> list:
    hashes, offsets = shingle_sets(texts, width)
    digests = [
        hashlib.blake2b(members, digest_size=16).digest()
        for members in split_sets(hashes, offsets)
    ]
    registers = hyperminhash.sketch(hashes, offsets)
    return [
        np.diff(offsets),
        digests,
        to_binary_array(
            registers.ravel(), np.arange(len(offsets)) * hyperminhash.BUCKETS
        ),
    ]


def _compute_shingles(width: int, texts: pa.Array) -> list[pa.Array]:
    hashes, offsets = shingle_sets(texts, width)
    return [to_list_array(hashes.view(np.int64), offsets)]


def _compute_band_keys(width: int, sketches: pa.Array) -> list[pa.Array]:
    keys = hyperminhash.band_keys(_unpack_registers(sketches), width)
    return [to_list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])]


def _unpack_registers(sketches: pa.Array) -> np.ndarray:
    return flatten_bytes(sketches)[0].view("<u2").reshape(-1, hyperminhash.BUCKETS)


def _find_spanning_edges(block: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of verified edges between the components in a block."""
    labels = block["component"].to_numpy().copy()
    registers = _unpack_registers(block["registers"].combine_chunks())
    hashes, offsets = flatten_lists(block["shingles"].combine_chunks())
    codes = split_sets(pa.array(hashes).dictionary_encode().indices.to_numpy(), offsets)
    sizes = np.diff(offsets)
    in_current_set = np.zeros(len(hashes), bool)
    distance_bounds = block["handicap"].to_numpy()
    threshold = config.percent / 100
    min_estimate = threshold - _PREFILTER_STD_ERRORS * hyperminhash.standard_error(
        min(threshold, 0.9)
    )

    edges = []
    for i, size in enumerate(sizes[:-1]):
        candidates = i + np.flatnonzero(
            (labels[i:] != labels[i])
            & (distance_bounds[i:] + distance_bounds[i] <= _LEVELS)
        )
        candidates = candidates[
            config.is_met(
                np.minimum(sizes[candidates], size), np.maximum(sizes[candidates], size)
            )
        ]
        if len(candidates):
            estimates = hyperminhash.estimate_jaccard(
                registers[i], size, registers[candidates], sizes[candidates]
            )
            candidates = candidates[estimates >= min_estimate]
        if len(candidates):
            in_current_set[codes[i]] = True
            is_shared = in_current_set[
                np.concatenate([codes[j] for j in candidates.tolist()])
            ]
            in_current_set[codes[i]] = False
            overlaps = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matched_labels = np.unique(
                labels[
                    candidates[
                        config.is_met(overlaps, size + sizes[candidates] - overlaps)
                    ]
                ]
            )
            edges += [(labels[i], label) for label in matched_labels]
            labels[np.isin(labels, matched_labels)] = labels[i]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), ["a", "b"])
