"""Data profiling and schema inference for comparing actual events with the declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from changetide.analytics.reports import ENCYCLOPEDIA_SUFFIX
from changetide.functions.clock import is_valid_epoch
from changetide.functions.events import is_human
from changetide.functions.json_text import (
    is_object,
    members,
    json_skeleton,
    value_kind,
    blank_string_values,
)
from changetide.schema import EVENT_COLUMNS, JSON_NAMES, leaf_fields
from changetide.storage.scratch import materialize


def field_profile(events: DataFrame) -> DataFrame:
    """Return null, empty and exact distinct counts for each change type and field."""
    field_paths = list(leaf_fields())
    field_values = array(*(col(path).cast("string") for path in field_paths))
    value = col("value")
    return (
        events.select("type", posexplode(field_values).alias("index", "value"))
        .groupBy("type", "index", "value")
        .count()
        .groupBy("type", lit(field_paths)[col("index")].alias("field"))
        .agg(
            F.sum("count").alias("events"),
            _weighted_count_if(value.isNull()).alias("nulls"),
            _weighted_count_if(value == "").alias("empties"),
            count(value).alias("distinct_values"),
        )
    )


def misspelt_servers(
    events: DataFrame, server_suffix: str = ENCYCLOPEDIA_SUFFIX
) -> DataFrame:
    """Find server names with uppercase letters or leading or trailing dots or spaces.

    ``uncounted_changes`` is the number of changes that the per-minute counts miss as a result.
    """
    server_name = col("server_name")
    normalized_name = lower(btrim(server_name, lit(". ")))
    is_uncounted = (
        is_human()
        & is_valid_epoch()
        & normalized_name.endswith(server_suffix)
        & ~server_name.endswith(server_suffix)
    )
    return (
        events.filter(server_name != normalized_name)
        .groupBy(server_name, normalized_name.alias("host"))
        .agg(
            count("*").alias("events"),
            count_if(is_uncounted).alias("uncounted_changes"),
        )
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Return the inferred type and non-null count of each JSON field in ``line``, up to two levels deep.

    Fields that are not ``declared`` are dropped during decoding. A mix of integers and floats widens
    to 'double'; any other mix falls back to 'string'. Nested fields are listed only if their parent
    is always an object.
    """
    field_stats = materialize(_count_json_fields(lines), "member-counts")
    struct_parents = field_stats.filter(
        col("name").isNull() & (col("least") == "struct")
    ).select("parent")
    schema_fields = field_stats.filter(col("name").isNull()).union(
        field_stats.filter(col("name").isNotNull()).join(
            struct_parents, "parent", "left_semi"
        )
    )
    min_type = F.min("least")
    max_type = F.max("greatest")
    inferred_type = when(
        (min_type == max_type) | ((min_type == "double") & (max_type == "long")),
        min_type,
    ).otherwise("string")
    declared_paths = {
        JSON_NAMES.get(path, path) for path in (*EVENT_COLUMNS, *leaf_fields())
    }
    return (
        schema_fields.groupBy(concat_ws(".", "parent", "name").alias("path"))
        .agg(inferred_type.alias("kind"), F.sum("filled").alias("filled"))
        .withColumn("declared", col("path").isin(sorted(declared_paths)))
    )


def _count_json_fields(lines: DataFrame) -> DataFrame:
    """Return the min and max type names and the non-null count per ``parent`` and ``name``.

    A null ``name`` denotes the parent field itself. Events share few distinct JSON skeletons, so
    each skeleton is parsed once instead of parsing every line.
    """
    text = col("text")
    parent_entry = array(
        struct(lit(None).cast("string").alias("key"), text.alias("value"))
    )
    entries = when(text.startswith("{"), concat(parent_entry, members(text))).otherwise(
        parent_entry
    )
    return (
        lines.filter(is_object("line"))
        .groupBy(json_skeleton("line").alias("outline"))
        .count()
        .select(
            "count",
            inline(members(blank_string_values("outline"))).alias("parent", "text"),
        )
        .select("count", "parent", inline(entries).alias("name", "value"))
        .groupBy("parent", "name", value_kind("value").alias("kind"))
        .agg(_weighted_count_if(col("value").isNotNull()).alias("filled"))
        .groupBy("parent", "name")
        .agg(
            F.min("kind").alias("least"),
            F.max("kind").alias("greatest"),
            F.sum("filled").alias("filled"),
        )
    )


def _weighted_count_if(condition: Column) -> Column:
    """Count the rows matching ``condition``, weighting each by its ``count`` column."""
    return F.sum(when(condition, col("count")).otherwise(0))
