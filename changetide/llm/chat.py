"""Flatten conversations of typed content parts into ChatML training text with a loss mask.

A turn is a list of parts: text, image, audio or document. A visitor defines how each type is rendered:
text is escaped, and an attachment becomes a placeholder, recorded with its reference and the number
of tokens that the model's processor will expand it to. Everything uses native Spark expressions.

    <|im_start|>user
    What is this?<|image|><|im_end|>

Every control token begins with ``<|``. Escaping inserts a backslash after each ``<`` that is followed
by ``|``, a backslash or the end of its part, so text cannot inject a control token, even across parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
)

from changetide.functions.columns import int_div
from changetide.llm.corpus import sanitize_text
from changetide.llm.steps import stored
from changetide.operators.joins import null_safe_join

PARTS_SCHEMA = "array<struct<type string, text string, reference string, width int, height int, seconds double, pages int>>"

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# A newline terminates the role, so newlines within a role are replaced with this token.
LINE_BREAK = "<|line_break|>"

TURNS_PER_BLOCK = 1024
SEGMENT_CHARS = 2**22
SKEW_THRESHOLD_TURNS = 50_000

_BLOCK_KEY = ("conv_id", "stretch")
_SORT_COLUMNS = ("turn", "text", "attachments", "loss_spans")
_ATTACHMENT_SCHEMA = (
    "struct<position long, type string, reference string, n_tokens long>"
)


@dataclass(frozen=True)
class PartVisitor:
    """Defines how each part type is flattened. Subclass it for another model's placeholders or token counts."""

    patch_pixels: int = 28
    default_image_pixels: int = 448
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Flatten a part to a struct of ``text, type, reference, n_tokens``. A null type defaults to text."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
            .withField("type", part_type)
            .withField("reference", part["reference"])
        )

    def visit_text(self, part: Column) -> Column:
        return flattened_part(escape(sanitize_text(part["text"])), lit(None))

    def visit_image(self, part: Column) -> Column:
        """Count one token per patch. An unknown width or height defaults to ``default_image_pixels``."""
        patch_columns, patch_rows = (
            ceil(
                _positive_or_default(part[dim], self.default_image_pixels)
                / self.patch_pixels
            )
            for dim in ("width", "height")
        )
        return flattened_part(lit("<|image|>"), patch_columns * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        """Count tokens at a fixed rate. An unknown or out-of-range duration defaults to one second."""
        seconds = _positive_or_default(
            when(part["seconds"] < 10**9, part["seconds"]), 1
        )
        return flattened_part(
            lit("<|audio|>"), ceil(seconds * self.audio_tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        """Count a fixed number of tokens per page. An unknown page count defaults to one."""
        return flattened_part(
            lit("<|document|>"),
            _positive_or_default(part["pages"], 1).cast("long") * self.tokens_per_page,
        )

    def visit_unknown(self, part: Column) -> Column:
        """Render any other type as a one-token placeholder, preserving its position and reference."""
        return flattened_part(lit("<|attachment|>"), lit(1))


def flattened_part(text: Column, n_tokens: Column) -> Column:
    """Build the struct that ``visit_`` methods return. A null ``n_tokens`` marks text rather than an attachment."""
    return struct(text.alias("text"), n_tokens.cast("long").alias("n_tokens"))


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def with_text_parts(turns_df: DataFrame) -> DataFrame:
    """Convert turns with a plain ``text`` column to ``conv_id, turn, role, parts``."""
    return turns_df.select(
        "conv_id",
        "turn",
        "role",
        array(struct(sanitize_text().alias("text"))).alias("parts"),
    )


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    learn_turn_end: bool = False,
    stretch_turns: int = TURNS_PER_BLOCK,
    segment_chars: int = SEGMENT_CHARS,
    crowd_turns: int = SKEW_THRESHOLD_TURNS,
) -> DataFrame:
    """Format conversations as ``conv_id, segment, n_turns, text, loss_spans, attachments, attachment_tokens``.

    ``turns_df`` has ``conv_id, turn, role`` and ``parts`` with some or all fields of ``PARTS_SCHEMA``.
    Positions are zero-based code point offsets, and spans are end-exclusive. The loss mask covers the
    assistant's text parts, plus its end-of-turn tokens if ``learn_turn_end`` is set.

    A typical conversation produces one row. To bound row size, a new row starts at each block of
    ``stretch_turns`` turn numbers, and after about ``segment_chars`` characters. A skewed block, with more
    than ``crowd_turns`` rows due to null or duplicate turn numbers, is also split across tasks. Sorting by
    ``segment`` restores conversation order. A single turn is never split, regardless of length.

    Null parts, texts and roles are treated as empty. Rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort last, ties are broken by formatted text, and duplicate rows are kept. Other
    columns are ignored, and empty input produces empty output.
    """
    block_id = coalesce(
        int_div(col("turn").cast("long"), stretch_turns), lit(2**63 - 1)
    ).alias("stretch")
    skewed_blocks_df = (
        turns_df.groupBy("conv_id", block_id).count().filter(col("count") > crowd_turns)
    )
    rendered_df = _render_turns(turns_df, visitor, learn_turn_end).select("*", block_id)

    turn_window = Window.partitionBy(*_BLOCK_KEY, "lane").orderBy(*_SORT_COLUMNS)
    char_offset = F.sum(length("text")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = _split_skewed_blocks(
        rendered_df, stored(skewed_blocks_df, "crowded-stretches")
    ).withColumn("at", coalesce(char_offset, lit(0)))
    segments_df = offsets_df.groupBy(
        *_BLOCK_KEY, "lane", int_div("at", segment_chars).alias("part")
    ).agg(
        sort_array(
            collect_list(struct("at", "text", "loss_spans", "attachments"))
        ).alias("turns")
    )

    def flatten_with_offsets(array_field: str, *offset_fields: str) -> Column:
        def shift_offsets(turn: Column, item: Column) -> Column:
            for name in offset_fields:
                item = item.withField(
                    name, item[name] + turn["at"] - col("turns")[0]["at"]
                )
            return item

        return flatten(
            transform(
                "turns",
                lambda turn: transform(
                    turn[array_field], lambda item: shift_offsets(turn, item)
                ),
            )
        )

    formatted_df = segments_df.select(
        "conv_id",
        struct("stretch", "lane", "part").alias("segment"),
        size("turns").alias("n_turns"),
        array_join("turns.text", "").alias("text"),
        flatten_with_offsets("loss_spans", "start", "end").alias("loss_spans"),
        flatten_with_offsets("attachments", "position").alias("attachments"),
    )
    attachment_tokens = aggregate(
        "attachments.n_tokens", lit(0).cast("long"), lambda acc, count: acc + count
    )
    return formatted_df.withColumn("attachment_tokens", attachment_tokens)


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of unescaped ``role, text`` structs, keeping the placeholders."""

    def parse_turn(body: Column) -> Column:
        role, content = (split(body, "\n", 2)[index] for index in (0, 1))
        role = replace(role, lit(LINE_BREAK), lit("\n"))
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return transform(
        regexp_extract_all(text, lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E")),
        parse_turn,
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""
    span_texts = transform(
        loss_spans,
        lambda span: unescape(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )
    return array_join(span_texts, "")


def _render_turns(
    turns_df: DataFrame, visitor: PartVisitor, learn_turn_end: bool
) -> DataFrame:
    """Render each turn independently as ``conv_id, turn, text, loss_spans, attachments``."""
    role = replace(escape(sanitize_text("role")), lit("\n"), lit(LINE_BREAK))
    flattened_df = turns_df.select(
        "conv_id",
        col("turn").cast("long"),
        col("role").eqNullSafe("assistant").alias("learnt"),
        concat(lit(TURN_START), role, lit("\n")).alias("header"),
        transform(
            _fill_missing_part_fields(turns_df), lambda part: visitor.visit(part)
        ).alias("parts"),
    )

    def accumulate_part(acc: Column, part: Column) -> Column:
        start = acc["end"]
        end = acc["end"] + length(part["text"])
        attachment = struct(
            start, part["type"], part["reference"], part["n_tokens"]
        ).cast(_ATTACHMENT_SCHEMA)
        is_text = part["n_tokens"].isNull()
        in_loss_mask = is_text & col("learnt") & (end > start)
        return struct(
            end.alias("end"),
            _append_if(acc["loss_spans"], _span(start, end), in_loss_mask).alias(
                "loss_spans"
            ),
            _append_if(acc["attachments"], attachment, ~is_text).alias("attachments"),
        )

    initial_acc = struct(length("header"), array(), array()).cast(
        f"struct<end long, loss_spans array<struct<start long, end long>>, attachments array<{_ATTACHMENT_SCHEMA}>>"
    )
    spans_df = flattened_df.withColumn(
        "placed", aggregate("parts", initial_acc, accumulate_part)
    )
    turn_end_span = _span(col("placed.end"), col("placed.end") + len(TURN_END))
    return spans_df.select(
        "conv_id",
        "turn",
        concat("header", array_join("parts.text", ""), lit(f"{TURN_END}\n")).alias(
            "text"
        ),
        _append_if(
            col("placed.loss_spans"), turn_end_span, col("learnt") & lit(learn_turn_end)
        ).alias("loss_spans"),
        "placed.attachments",
    )


def _split_skewed_blocks(
    rendered_df: DataFrame, skewed_blocks_df: DataFrame
) -> DataFrame:
    """Add a ``lane`` column: the range partition id, in sort order, for skewed blocks and 0 for all others."""
    if skewed_blocks_df.isEmpty():
        return rendered_df.withColumn("lane", lit(0))
    unskewed_df, skewed_df = (
        null_safe_join(rendered_df, skewed_blocks_df, _BLOCK_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    # The row id only breaks ties between identical rows. Range bounds are sampled, so materialize to avoid resampling.
    partitioned_df = skewed_df.withColumn(
        "row", monotonically_increasing_id()
    ).repartitionByRange(*_BLOCK_KEY, *_SORT_COLUMNS, "row")
    split_df = stored(
        partitioned_df.drop("row").withColumn("lane", spark_partition_id()),
        "crowded-turns",
    )
    return unskewed_df.withColumn("lane", lit(0)).unionByName(split_df)


def _fill_missing_part_fields(turns_df: DataFrame) -> Column:
    """Conform ``parts`` to ``PARTS_SCHEMA``, filling missing fields with nulls."""
    input_fields = turns_df.select("parts").schema[0].dataType.elementType.names
    expected_fields = (
        turns_df.select(lit(None).cast(PARTS_SCHEMA))
        .schema[0]
        .dataType.elementType.names
    )

    def fill_fields(part: Column) -> Column:
        return struct(
            *(
                part[name] if name in input_fields else lit(None)
                for name in expected_fields
            )
        )

    return coalesce(
        transform("parts", fill_fields).cast(PARTS_SCHEMA), array().cast(PARTS_SCHEMA)
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _append_if(items: Column, item: Column, condition: Column) -> Column:
    return when(condition, concat(items, array(item))).otherwise(items)


def _positive_or_default(value: Column, default: int) -> Column:
    return when(value > 0, value).otherwise(default)
