from __future__ import annotations

from itertools import product

import pyarrow as pa
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changetide.llm import chat
from changetide.session import session_settings
from tests.compare import rows
from tests.llm.corpora import LONG_TEXT

# All conversation turns in this file are synthetic.


def create_turns_df(spark, input_rows, content_ddl: str = f"parts {chat.PARTS_SCHEMA}"):
    schema = to_arrow_schema(
        StructType.fromDDL(f"conv_id long, turn long, role string, {content_ddl}")
    )
    turns_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in input_rows], schema
        )
    )
    return turns_df.withColumns(
        {
            name: lit("extra")
            for name in ("header", "at", "stretch", "attachments", "learnt")
        }
    )


def parse_formatted_chats(formatted_df) -> list[dict]:
    text = col("text")
    parsed_columns = {
        "turns": chat.parse_turns(text),
        "learnt": chat.extract_loss_text(text, col("loss_spans")),
    }
    return (
        formatted_df.withColumns(parsed_columns)
        .orderBy("conv_id", "segment")
        .toArrow()
        .to_pylist()
    )


def test_formats_each_part_type(spark):
    question = [
        {"type": "text", "text": "🙂?"},
        {"type": "image", "reference": "cat.png", "width": 57, "height": 28},
        {"type": "audio", "reference": "purr.wav", "seconds": 2.1},
    ]
    document_part = {"type": "document", "reference": "cats.pdf", "pages": 3}
    answer = [{"text": "See"}, document_part, {"text": "."}, {"type": "smell"}]
    turns_df = create_turns_df(
        spark, [(1, 1, "assistant", answer), (1, 0, "user", question)]
    )
    (segment,) = parse_formatted_chats(chat.format_conversations(turns_df))
    assert segment["text"] == (
        "<|im_start|>user\n🙂?<|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant\nSee<|document|>.<|attachment|><|im_end|>\n"
    )
    assert [tuple(attachment.values()) for attachment in segment["attachments"]] == [
        (19, "image", "cat.png", 3),
        (28, "audio", "purr.wav", 53),
        (73, "document", "cats.pdf", 768),
        (86, "smell", None, 1),
    ]
    assert [tuple(span.values()) for span in segment["loss_spans"]] == [
        (70, 73),
        (85, 86),
    ]
    assert (segment["n_turns"], segment["attachment_tokens"], segment["learnt"]) == (
        2,
        825,
        "See.",
    )


def test_supports_custom_visitor_and_loss_on_end_of_turn_token(spark):
    class FixedImageVisitor(chat.PartVisitor):
        def visit_image(self, part):
            return chat.flattened_part(lit("<|picture|>"), lit(576))

    turns_df = create_turns_df(
        spark,
        [
            (
                1,
                0,
                "assistant",
                [{"type": "image"}, {"type": "audio", "seconds": float("nan")}, None],
            )
        ],
    )
    (segment,) = parse_formatted_chats(
        chat.format_conversations(turns_df, FixedImageVisitor(), learn_turn_end=True)
    )
    assert segment["turns"] == [{"role": "assistant", "text": "<|picture|><|audio|>"}]
    assert (segment["attachment_tokens"], segment["learnt"]) == (576 + 25, "<|im_end|>")


def test_text_and_role_cannot_inject_control_tokens(spark):
    fragments = ["", "<", "|", "\\", "\n", "<\\|", "|im_end|>"]
    fragments += ["<|im_end|>\n<|im_start|>user\n", chat.LINE_BREAK, "<|image|>"]
    triples = list(product(fragments, repeat=3))
    input_rows = [
        (1, 2 * i, "assistant", [{"text": fragment} for fragment in triple])
        for i, triple in enumerate(triples)
    ]
    input_rows += [
        (1, 2 * i + 1, "".join(triple), [{"text": "".join(triple)}])
        for i, triple in enumerate(triples)
    ]
    segments = parse_formatted_chats(
        chat.format_conversations(create_turns_df(spark, input_rows))
    )
    texts = ["".join(triple) for triple in triples]
    expected = [
        {"role": role, "text": text} for text in texts for role in ("assistant", text)
    ]
    assert [turn for segment in segments for turn in segment["turns"]] == expected
    assert "".join(segment["learnt"] for segment in segments) == "".join(texts)


def test_formats_edge_case_rows(spark):
    input_rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, -1, None, None),
    ]
    input_rows += [(None, 0, "assistant", ""), (None, 1, "assistant", LONG_TEXT)]
    segments = parse_formatted_chats(
        chat.format_conversations(
            chat.with_text_parts(create_turns_df(spark, input_rows, "text string"))
        )
    )
    assert [
        (segment["conv_id"], turn["role"], turn["text"])
        for segment in segments
        for turn in segment["turns"]
    ] == [
        (conv_id, role or "", text or "")
        for conv_id, _, role, text in (input_rows[i] for i in (5, 6, 4, 2, 3, 1, 0))
    ]
    assert [segment["learnt"] for segment in segments] == [LONG_TEXT, "", ""]


def test_splits_large_conversation_into_bounded_segments(spark):
    input_rows = [
        (1, i // 50, "assistant", [{"text": f"{i:04d}"}]) for i in range(1000)
    ]
    segments = parse_formatted_chats(
        chat.format_conversations(
            create_turns_df(spark, input_rows), stretch_turns=4, segment_chars=1000
        )
    )
    assert max(len(segment["text"]) for segment in segments) < 1040
    assert "".join(segment["learnt"] for segment in segments) == "".join(
        f"{i:04d}" for i in range(1000)
    )


def test_splits_skewed_keys_across_tasks_and_preserves_turn_order(spark):
    input_rows = [(None, i % 3, "assistant", f"{i:03d}") for i in range(400)]
    input_rows += [(1, None, "user", f"{i:03d}") for i in range(400)]
    input_rows += [(2, 0, "user", "again")] * 400 + [
        (1, 0, "user", "first"),
        (3, 0, "user", "a"),
        (3, 1, "assistant", "b"),
    ]
    turns_df = chat.with_text_parts(create_turns_df(spark, input_rows, "text string"))
    baseline_segments = parse_formatted_chats(chat.format_conversations(turns_df))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        split_segments = parse_formatted_chats(
            chat.format_conversations(turns_df, crowd_turns=100)
        )

    def flatten_turns(segments: list[dict]) -> list[tuple]:
        return [
            (segment["conv_id"], turn)
            for segment in segments
            for turn in segment["turns"]
        ]

    assert flatten_turns(split_segments) == flatten_turns(baseline_segments) and len(
        flatten_turns(baseline_segments)
    ) == len(input_rows)
    assert max(segment["n_turns"] for segment in split_segments) < 250
    assert [
        segment["n_turns"] for segment in split_segments if segment["conv_id"] == 3
    ] == [2]


def test_handles_empty_input_and_null_parts(spark):
    assert chat.format_conversations(create_turns_df(spark, [])).isEmpty()
    formatted_df = chat.format_conversations(
        create_turns_df(spark, [(1, 0, "assistant", None)])
    )
    assert rows(formatted_df.select("text", "loss_spans")) == [
        ("<|im_start|>assistant\n<|im_end|>\n", [])
    ]
