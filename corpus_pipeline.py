"""From raw documents to packed training sequences: filter, deduplicate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder containing ``labels``. All
stages except the last return documents with the same columns as their input.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from changetide.llm.corpus import read_table
from changetide.llm.exact_duplicates import drop_exact_duplicates
from changetide.llm.near_duplicates import drop_near_duplicates
from changetide.llm.packing import pack_pieces
from changetide.llm.queries import (
    SOURCE_OWNERSHIP,
    checksummed_pieces,
    train_quality_classifier,
)
from changetide.llm.secret_scan import redact_secrets
from changetide.llm.steps import write_result
from changetide.session import build_session
from changetide.storage.folders import Folder
from changetide.storage.scratch import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier and drop low-quality documents. Nothing is dropped without usable labels."""
    return train_quality_classifier(docs, sf_dir).keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% five-word shingle overlap) and all texts without words."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except widely copied examples, and recompute ``n_chars``. Null texts stay null."""
    return redact_secrets(docs, SOURCE_OWNERSHIP).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document pieces into 2,048-token sequences. Null or empty text yields only the end-of-text token.

    Pieces retain their token ``ids`` so that ``assemble_sequences`` can read the table.
    """
    return pack_pieces(checksummed_pieces(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is written as Parquet under ``output`` (by default a new shared folder) and read back by
    the next stage. Stages completed by an earlier run with the same ``output`` are skipped.
    """
    output_dir = Folder(spark, output or scratch_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = output_dir / name
        if not stage_dir.exists():
            write_result(stage_dir, lambda: stage(spark, docs, sf_dir))
        docs = spark.read.parquet(stage_dir.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument(
        "output",
        help="folder for the table of each stage; give the same one again to resume",
    )
    arguments = parser.parse_args()
    print(
        run(build_session(), arguments.data, arguments.output).count(), "pieces packed"
    )
