"""Named queries that each run one operator on the full tables in a data directory and summarize its output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from changetide.llm.byte_bpe import encode_documents
from changetide.llm.corpus import read_table
from changetide.llm.exact_duplicates import exact_duplicate_groups
from changetide.llm.labels import in_fold
from changetide.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from changetide.llm.packing import split_into_pieces, pack_pieces
from changetide.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from changetide.llm.secret_scan import Ownership, scan_secrets
from changetide.llm.token_store import TokenStore
from changetide.llm.tokenization import resolve_vocabulary_file
from changetide.llm.toxicity import ToxicityClassifier
from changetide.storage.scratch import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7

# The documents table has no repository column, so treat each document as a repository owned by its source.
SOURCE_OWNERSHIP = Ownership(owner="source", repository="doc_id")

EXACT_DUPLICATES_SQL = r"""
WITH squeezed AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM squeezed WINDOW same AS (PARTITION BY text)
"""


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component, at 85% five-word shingle similarity."""
    return near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SimilarityConfig(percent=85)
    ).drop("row_key")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of high quality with a neural network trained on four of five folds."""
    docs = read_table(spark, sf_dir, "documents")
    return _with_prediction(
        train_quality_classifier(docs, sf_dir).score(docs),
        in_fold(0, of=5),
        QUALITY_THRESHOLD,
    )


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on ``docs`` with the labels in ``data_dir``, holding out one of five folds."""
    return QualityClassifier.fit(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(~in_fold(0, of=5)),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of toxicity with gradient-boosted trees trained on two of three folds."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = in_fold(1, of=3)
    classifier = ToxicityClassifier.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    return _with_prediction(classifier.score(docs), is_held_out, TOXICITY_THRESHOLD)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained when deduplicating on whitespace-normalized text."""
    return exact_duplicate_groups(read_table(spark, sf_dir, "documents")).drop(
        "n_chunks", "row_key"
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into sequences of at most 2,048 tokens and return each piece's position."""
    return pack_pieces(
        checksummed_pieces(read_table(spark, sf_dir, "documents")).drop("ids")
    )


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with end token id 0, split them into pieces and add a CRC32 of each piece's token ids."""
    return split_into_pieces(
        docs, resolve_vocabulary_file(WORD_TOKENIZER), end_id=0
    ).withColumn("ids_crc32", crc32("ids"))


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded text."""
    encoded_df = encode_documents(
        read_table(spark, sf_dir, "documents"),
        resolve_vocabulary_file(BYTE_RANKS),
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip documents through a token store with end token id 1 and return their positions and checksums."""
    store = TokenStore(spark, scratch_path(spark, "token-store"))
    store.write(
        read_table(spark, sf_dir, "documents"),
        resolve_vocabulary_file(WORD_TOKENIZER),
        end_id=1,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize secrets per document: base-rule counts and digest, all spans, and live and example counts."""

    def filter_findings(field: str, value: str | bool) -> Column:
        return F.filter("findings", lambda finding: finding[field] == value)

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return scan_secrets(
        read_table(spark, sf_dir, "documents"), SOURCE_OWNERSHIP
    ).select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        sha2(format_spans(filter_findings("base", True)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        *(
            size(filter_findings("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def _with_prediction(
    scores_df: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
