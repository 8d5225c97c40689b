"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key",
    "row",
    "rank",
    "others",
    "kept",
    "keep_id",
    "component_id",
    "node",
    "digest",
    "score",
    "features",
    "probability",
    "label",
    "quality",
    "toxic",
    "fingerprint",
    "ids",
    "length",
    "piece",
    "sequence_id",
    "offset",
    "start",
    "findings",
    "spans",
    "candidates",
    "count",
    "lot",
)

_SYLLABLES = (
    "an be ci do el fa gu hi in jo ka lu me no or pa qui re su ti un ve".split()
)


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int = 60) -> str:
    return " ".join(generate_words(seed, num_words))


def replace_words(words: list[str], seed: int, num_replacements: int) -> str:
    """Join ``words`` into a text, replacing a random sample of them with unique words."""
    replaced_indices = set(
        random.Random(seed).sample(range(len(words)), num_replacements)
    )
    return " ".join(
        f"new{seed}x{i}" if i in replaced_indices else word
        for i, word in enumerate(words)
    )


LONG_TEXT = generate_text(7, 150_000)

# Covers nulls, empty and very long texts, a duplicate row, duplicate ids and duplicate texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "Two words"),
    (4, "Two words"),
    (5, generate_text(1)),
    (5, generate_text(2)),
    (-6, generate_text(2)),
    (None, generate_text(1)),
    (None, generate_text(3)),
    (None, None),
    (7, "Ünï cödé 漢字 🙂 é \x00   it's  <|endoftext|> ΟΔΟΣ\x1c12"),
    (2**40, LONG_TEXT),
]


def create_document_table(rows) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (doc_id, text, None, rest[0] if rest else None, text and len(text) or None)
        for doc_id, text, *rest in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows], DOCUMENT_SCHEMA
    )


def create_documents_df(spark, rows):
    """Build a DataFrame from ``create_document_table(rows)`` with all ``CONFLICTING_COLUMNS`` added."""
    table = create_document_table(rows)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table)


def read_texts(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def compute_holdout_recall(
    scores_df, data_dir: str, label_col: str
) -> tuple[float, float]:
    """Return the recall for classes 0 and 1 on the held-out documents."""
    labels_pdf = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    holdout_pdf = scores_df.where("held_out").toPandas().merge(labels_pdf, on="doc_id")
    return tuple(
        (holdout_pdf[holdout_pdf[label_col] == label].predicted == label).mean()
        for label in (0, 1)
    )


def min_doc_id(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
