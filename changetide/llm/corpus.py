"""Helpers for reading, keying, deduplicating and sampling document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from changetide.functions.columns import ColumnOrName, as_column

_HASH_RANGE = 2**62
# All fields are nullable to match keys read from Parquet. Otherwise, joining the two would add a shuffle.
_ROW_KEY_SCHEMA = "struct<no_id boolean, doc_id long, text_hash long>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, cast to long, and the sanitized ``text``."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def row_key() -> Column:
    """Build the key that identifies a document. It sorts by id, nulls last, then by text hash."""
    doc_id = col("doc_id").cast("long")
    return struct(doc_id.isNull(), doc_id, xxhash64(sanitize_text())).cast(
        _ROW_KEY_SCHEMA
    )


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``row_key`` and the sanitized ``text``."""
    return docs.select(row_key().alias("row_key"), sanitize_text().alias("text"))


def deduplicate_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``row_key`` in ``keys``. Texts are shuffled once.

    Ties between rows with the same id and text are broken by the other columns, so the result is
    deterministic. Each task drops its local duplicates before the shuffle.
    """
    tiebreaker = to_json(struct("*").dropFields("text"))
    keyed_df = docs.select(
        row_key().alias("row_key"), tiebreaker.alias("others"), struct("*").alias("row")
    )
    ranked_df = keyed_df.withColumn(
        "rank", row_number().over(Window.partitionBy("row_key").orderBy("others"))
    )
    return (
        ranked_df.filter(col("rank") == 1)
        .join(keys.select("row_key").distinct(), "row_key")
        .select("row.*")
    )


def bounded_sample(df: DataFrame, max_rows: int, *hash_columns: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``hash_columns``, so the result is independent of partitioning.

    Rows are prefiltered by a hash threshold, so the tasks emit about twice the sample size in total
    rather than a full sample each.
    """
    row_hash = pmod(xxhash64(*hash_columns), lit(_HASH_RANGE))
    fraction = min(1.0, (2 * max_rows + 20) / max(df.count(), 1))
    return (
        df.filter(row_hash <= int(fraction * _HASH_RANGE))
        .orderBy(row_hash)
        .limit(max_rows)
    )
