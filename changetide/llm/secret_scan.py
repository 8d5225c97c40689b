"""Detect and redact secrets, classifying each by how widely it occurs in the corpus.

A real credential belongs to one owner, even if it appears in many of that owner's repositories,
whereas a tutorial key appears under many owners. Candidates are therefore aggregated across the
corpus by the hash of their value, and each is assigned a verdict:

``example``  Widely copied: meets the thresholds for distinct owners and repositories.
``live``     Not widely copied, and looks random.
``inert``    Not widely copied, but a placeholder or a low-entropy value.

Candidates are shuffled as hashes and offsets, never as plaintext. Scanning does not shuffle text either.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from changetide.llm.corpus import row_key, sanitize_text
from changetide.llm.secret_patterns import (
    CANDIDATES_TYPE,
    find_candidates,
    may_have_candidates,
)
from changetide.llm.steps import stored
from changetide.llm.tasks import map_column
from changetide.operators.joins import null_safe_join

REDACTED = "[SECRET]"


@dataclass(frozen=True)
class Ownership:
    """Owner and repository column names, and the minimum distinct counts to classify a value as an example.

    Null owners count as a single owner, and an owner's null repositories count as a single repository.
    """

    owner: str = "owner"
    repository: str = "repository"
    example_owners: int = 3
    example_repositories: int = 5


def scan_secrets(docs: DataFrame, ownership: Ownership = Ownership()) -> DataFrame:
    """Return ``doc_id, findings`` for each row, with findings sorted by start offset and then rule order.

    Each finding has ``start, end`` (zero-based code point offsets, end exclusive), ``kind, base, verdict,
    owners, repositories`` and the value's ``digest``. Base-rule matches are reported regardless of
    verdict; other matches are reported only if they are live.

    Null or empty texts have no findings, and long texts are scanned in full. Duplicate rows get the
    same findings and do not inflate owner counts. Null or duplicate ids do not affect the findings.
    Extra columns are ignored, and empty input produces empty output.
    """
    scanned_df = _scan_candidates(docs, ownership)
    joined_df = null_safe_join(
        scanned_df.select("row_key"),
        _build_findings(scanned_df, ownership),
        ["row_key"],
        "left",
    )
    return joined_df.select(
        "row_key.doc_id", coalesce("findings", array()).alias("findings")
    )


def redact_secrets(docs: DataFrame, ownership: Ownership = Ownership()) -> DataFrame:
    """Replace each non-example finding in ``text`` with ``REDACTED``, preserving all rows and columns.

    Overlapping findings are merged into one replacement. Rows that do not match the prefilter,
    including null texts, pass through unchanged and are not shuffled.
    """
    findings_df = _build_findings(_scan_candidates(docs, ownership), ownership)
    spans_df = findings_df.select(
        "row_key",
        F.filter("findings", lambda finding: finding["verdict"] != "example").alias(
            "spans"
        ),
    )
    matches_prefilter = arrow_udf(may_have_candidates, "boolean")(sanitize_text())

    flagged_df = docs.where(matches_prefilter).select(
        row_key().alias("row_key"), struct("*").alias("row")
    )
    redacted_text = arrow_udf(_redact_spans, "string")(
        sanitize_text("row.text"), col("spans.start"), col("spans.end")
    )
    # Shuffling the few flagged rows puts the two UDFs in separate tasks, so each core needs only one Python worker.
    joined_df = null_safe_join(flagged_df, spans_df.hint("merge"), ["row_key"], "left")
    redacted_df = joined_df.select(
        col("row").withField("text", redacted_text).alias("row")
    )
    return docs.where(~matches_prefilter).union(redacted_df.select("row.*"))


def _scan_candidates(docs: DataFrame, ownership: Ownership) -> DataFrame:
    texts_df = docs.select(
        row_key().alias("row_key"),
        col(ownership.owner).cast("string").alias("owner"),
        col(ownership.repository).cast("string").alias("repository"),
        sanitize_text().alias("text"),
    )
    output_ddl = f"candidates {from_arrow_type(CANDIDATES_TYPE).simpleString()}"
    return stored(
        map_column(texts_df, "text", find_candidates, output_ddl), "secret-candidates"
    )


def _build_findings(scanned_df: DataFrame, ownership: Ownership) -> DataFrame:
    """Materialize ``row_key, findings`` for documents with at least one finding."""
    candidates_df = scanned_df.select(
        "row_key", "owner", "repository", inline("candidates")
    )
    # Aggregate in stages so that very common values are partially aggregated in each task, avoiding skew.
    owner_counts_df = (
        candidates_df.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    digest_counts_df = owner_counts_df.groupBy("digest").agg(
        count("*").alias("owners"), F.sum("count").alias("repositories")
    )

    is_example = (col("owners") >= ownership.example_owners) & (
        col("repositories") >= ownership.example_repositories
    )
    verdict = (
        when(is_example, "example").when(col("looks_live"), "live").otherwise("inert")
    )
    classified_df = null_safe_join(
        candidates_df.drop("owner", "repository"), digest_counts_df, ["digest"]
    ).withColumn("verdict", verdict)
    finding_struct = struct(
        "start",
        "rule",
        "end",
        "kind",
        "base",
        "verdict",
        "owners",
        "repositories",
        "digest",
    )
    sorted_findings = transform(
        sort_array(collect_set(finding_struct)),
        lambda finding: finding.dropFields("rule"),
    )
    reported_df = classified_df.where(col("base") | (col("verdict") == "live"))
    return stored(
        reported_df.groupBy("row_key").agg(sorted_findings.alias("findings")),
        "secret-findings",
    )


def _redact_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    results = []
    for text, text_starts, text_ends in zip(
        texts.to_pylist(), starts.to_pylist(), ends.to_pylist()
    ):
        parts, cursor = [], 0
        for start, end in zip(text_starts or (), text_ends or ()):
            if start >= cursor:
                parts += [text[cursor:start], REDACTED]
            cursor = max(cursor, end)
        results.append("".join([*parts, text[cursor:]]))
    return pa.array(results, pa.string())
