"""Find members of a bipartite graph whose item sets have a Jaccard similarity of at least 0.5.

An exact set-similarity join with prefix, length and position filters (Xiao et al., 2008). Each
member's items are ranked by descending frequency. The overlap of two members is bounded by the
rank of their rarest shared item, so only items late in the ranking serve as signatures (the
``witness`` column), and an item common to all members never generates a candidate pair. Large sets
often share a rare item by chance, so they must share several signatures (Wang, Li and Feng, 2012).
Results are not capped and there are no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from changetide.functions.columns import int_div
from changetide.operators.joins import null_safe_join
from changetide.operators.sequences import with_sequence_columns, position
from changetide.storage.scratch import materialize

# Most members have few items, and a single item is not selective enough, so they are joined on item pairs.
FEW_ITEMS = 8
MEMBERS_PER_BLOCK = 500


def jaccard_self_join(edges: DataFrame) -> DataFrame:
    """Return one ``(member, other, shared, jaccard)`` row per pair of members with a Jaccard index of at least 0.5.

    ``edges`` must be materialized, distinct rows ``(member, item, member_degree, item_degree)`` for
    members with at least two items.
    """
    edges = edges.filter(col("item_degree") > 1).withColumnRenamed(
        "member_degree", "size"
    )
    edges = edges.select(
        "member", "size", (-col("item_degree")).alias("rarity"), "item"
    )
    signatures = _item_pair_signatures(edges).unionByName(
        _single_item_signatures(edges)
    )
    # A match requires an overlap of at least half of the larger set and two thirds of the smaller set.
    size, max_overlap = col("size"), col("room")
    signatures = materialize(
        signatures.filter(max_overlap >= _min_overlap_bound(int_div(size + 1, 2))),
        "witnesses",
    )
    smaller = signatures.filter(
        col("can_be_smaller")
        & (max_overlap >= _min_overlap_bound(_min_required_overlap(2 * size)))
    )
    larger = signatures.select("witness", "member", "size", "room").toDF(
        "witness", "other", "other_size", "other_room"
    )

    size_sum = size + col("other_size")
    required_overlap = _min_required_overlap(size_sum)
    candidates = (
        _join_on_signature(smaller, larger)
        .filter(array("size", "member") < array("other_size", "other"))
        .filter(least("room", "other_room") >= _min_overlap_bound(required_overlap))
        .groupBy("member", "other", "size", "other_size")
        .count()
        .filter(col("count") > required_overlap - _min_overlap_bound(required_overlap))
        .drop("count")
    )
    items = edges.select("member", "item")
    return (
        null_safe_join(candidates, items, ["member"])
        .join(items.toDF("other", "item"), ["other", "item"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
        .filter(col("shared") >= required_overlap)
        .select(
            "member",
            "other",
            "shared",
            (col("shared") / (size_sum - col("shared"))).alias("jaccard"),
        )
    )


def _join_on_signature(smaller: DataFrame, larger: DataFrame) -> DataFrame:
    """Join on ``witness``, salting skewed signatures into blocks so that each pair of blocks has its own join key.

    AQE would not split these partitions: it detects skew by input size, and here it is the output that is large.
    """
    num_blocks = ceil(count("*") / MEMBERS_PER_BLOCK).alias("blocks")
    skewed_keys = materialize(
        larger.groupBy("witness").agg(num_blocks).filter(col("blocks") > 1),
        "heavy-witnesses",
    )

    def add_salt_columns(
        df: DataFrame, member_col: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        df = null_safe_join(df, skewed_keys, ["witness"], "left").fillna({"blocks": 1})
        df = df.withColumn(salt_col, pmod(xxhash64(member_col), col("blocks")))
        return df.withColumn(
            other_salt_col, explode(sequence(lit(0), col("blocks") - 1))
        ).drop("blocks")

    left = add_salt_columns(smaller, "member", "row", "column")
    right = add_salt_columns(larger, "other", "column", "row")
    return left.join(right.hint("merge"), ["witness", "row", "column"])


def _min_required_overlap(size_sum: Column) -> Column:
    """Return the minimum overlap for a match: Jaccard >= 0.5 if and only if ``3 * overlap >= size_sum``."""
    return int_div(size_sum + 2, 3)


def _min_overlap_bound(overlap: Column) -> Column:
    """Return the minimum overlap bound (``room``) that a signature needs to be counted.

    The n-th shared item has a bound of at least n, so at least a tenth of a match's shared items qualify.
    """
    return overlap - int_div(overlap, 10)


def _single_item_signatures(edges: DataFrame) -> DataFrame:
    """Build one signature per item for large sets; ``room`` is the maximum overlap if that is the rarest shared item."""
    ranked = with_sequence_columns(
        edges.filter(col("size") > FEW_ITEMS),
        ["member"],
        ["rarity", "item"],
        {"room": position()},
    )
    signature = array("item").alias("witness")
    return ranked.select(
        "member", "size", signature, "room", lit(True).alias("can_be_smaller")
    )


def _item_pair_signatures(edges: DataFrame) -> DataFrame:
    """Build item-pair signatures for small sets and for sets small enough to match one."""
    return (
        edges.filter(col("size") <= 2 * FEW_ITEMS)
        .groupBy("member", "size")
        .agg(sort_array(collect_list(struct("rarity", "item"))).item.alias("ranked"))
        .select("*", posexplode("ranked").alias("index", "item"))
        .withColumn(
            "rarer", explode(F.slice("ranked", col("index") + 2, 2 * FEW_ITEMS))
        )
        .select(
            "member",
            "size",
            array("item", "rarer").alias("witness"),
            (col("index") + 2).alias("room"),
            (col("size") <= FEW_ITEMS).alias("can_be_smaller"),
        )
    )
