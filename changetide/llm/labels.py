"""Labelled examples for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, when, xxhash64

from changetide.llm.corpus import bounded_sample, select_id_and_text
from changetide.llm.steps import stored
from changetide.operators.ranking import first_per_key


def in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``of`` equals ``fold``. Null ids are in no fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % of == fold, lit(False)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct ``(text, label)`` pairs, independent of partitioning.

    ``labels`` must contain ``doc_id`` and ``label_col``. Values other than 0 and 1 are ignored, as are
    documents with conflicting labels. If an id has several texts, one is used. Ids are sampled
    first, so only the sampled texts are shuffled.
    """
    value = col(label_col).try_cast("int")
    valid_labels = labels.filter(value.isin(0, 1)).groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    valid_labels = valid_labels.agg(
        when(F.min(value) == F.max(value), F.min(value)).alias("label")
    ).dropna()
    texts = select_id_and_text(docs)
    matched_labels = stored(
        valid_labels.join(texts.select("doc_id").distinct(), "doc_id"), "labels"
    )
    sampled = texts.join(
        broadcast(bounded_sample(matched_labels, max_rows, "doc_id")), "doc_id"
    )
    return (
        first_per_key(sampled, ["doc_id"], [xxhash64("text")])
        .select("text", "label")
        .distinct()
    )
