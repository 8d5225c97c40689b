"""Explicit shuffles for streams of decoded topic records, which get neither caching nor adaptive query execution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from changetide.functions.columns import expand_once
from changetide.schema import POSITION_COLUMNS

DEFAULT_SPREAD = 4096


def with_exchange_reuse(events: DataFrame) -> DataFrame:
    """Add a reusable shuffle so a plan with multiple branches reads and decodes the topic only once.

    Spark reuses identical exchanges. Packing each row into a struct stops branch-specific filters
    and projections from being pushed below the exchange, which would prevent reuse.
    """
    packed = events.select(struct(*events.columns).alias("event"))
    return packed.repartition(*(f"event.{name}" for name in POSITION_COLUMNS)).select(
        expand_once(col("event"))
    )


def deduplicate_events(
    events: DataFrame, columns: Sequence[str], num_salts: int = DEFAULT_SPREAD
) -> DataFrame:
    """Return the distinct combinations of ``columns``, one of which must be the watermark column.

    Streaming deduplication has no map-side step, so rows are first salted by topic position and
    deduplicated per salt. At most ``num_salts`` copies of a row then reach one task in the final pass.
    """
    salted = events.select(
        *columns, pmod(xxhash64(*POSITION_COLUMNS), lit(num_salts)).alias("_group")
    )
    return salted.dropDuplicates().drop("_group").dropDuplicates()
