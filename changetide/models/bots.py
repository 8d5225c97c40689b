"""Detect unflagged bots by classifying accounts and events on behaviour alone.

Neither model uses the bot flag or the username as a feature.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    log,
    log1p,
    log2,
    signum,
    stddev_pop,
    when,
)

from changetide.functions.events import KNOWN_TYPES, is_save, length_delta
from changetide.functions.text import comment_style_features, shape, words
from changetide.models.scoring import (
    to_numeric_features,
    fit_score_column,
    train_and_save_scorer,
    with_saved_score,
)
from changetide.operators.codec import decode_records
from changetide.operators.events import filter_not_null, filter_valid_timestamps
from changetide.operators.joins import null_safe_join
from changetide.schema import POSITION_COLUMNS
from changetide.storage.lookups import prune_by_keys, load_or_create_lookup
from changetide.storage.scratch import materialize
from changetide.streaming.jobs import StreamJob
from changetide.streaming.sinks import enriching_sink

EVENT_FIELDS = ("type", "namespace", "minor", "comment", "length", "server_name")
NUM_HASH_FEATURES = 2**14

# Hold out one in this many accounts for testing, based on each account's first timestamp.
HOLDOUT_MODULUS = 4


def classify_accounts(events: DataFrame, min_events: int = 3) -> DataFrame:
    """Fit on the 'train' split and score every account with at least ``min_events`` labelled events."""
    features = _account_features()
    is_held_out = F.min("timestamp") % HOLDOUT_MODULUS == 0
    accounts = (
        filter_valid_timestamps(filter_not_null(events, "user", "bot"))
        .groupBy("user")
        .agg(
            count("*").alias("events"),
            (2 * count_if("bot") > count("*")).alias("is_bot"),
            when(is_held_out, "test").otherwise("train").alias("split"),
            *to_numeric_features(features),
        )
    )
    accounts = materialize(accounts.filter(col("events") >= min_events), "accounts")
    score = fit_score_column(
        accounts.filter(col("split") == "train"), col("is_bot"), features
    )
    return accounts.select("user", "is_bot", "split", score.alias("score"))


def train_event_scorer(archive: DataFrame, model_path: str) -> None:
    """Train an event-level bot classifier and save it to a new folder."""
    examples = filter_not_null(archive, "bot").withColumn("tokens", _event_tokens())
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    # Disable standardization so regularization shrinks the weights of rare tokens more strongly.
    train_and_save_scorer(
        examples,
        col("bot"),
        hashing_tf,
        model_path,
        standardization=False,
        regParam=0.001,
    )


def event_scores_job(
    records: DataFrame, model_path: str, archive: DataFrame, path: str
) -> StreamJob:
    """Append a score for every event with an ID; ``unseen`` flags events absent from the training archive."""
    archived_ids = (
        filter_not_null(archive, "meta.id")
        .select(col("meta.id").alias("event_id"))
        .distinct()
    )
    archive_lookup = load_or_create_lookup(archived_ids, ["event_id"], path).withColumn(
        "unseen", lit(False)
    )
    events = filter_not_null(
        decode_records(records, ["meta.id", "bot", *EVENT_FIELDS]), "meta.id"
    )
    tokenized = events.select(
        *POSITION_COLUMNS,
        "bot",
        col("meta.id").alias("event_id"),
        _event_tokens().alias("tokens"),
    )

    def add_unseen_flag(batch: DataFrame) -> DataFrame:
        joined = null_safe_join(
            batch,
            prune_by_keys(archive_lookup, batch, ["event_id"]),
            ["event_id"],
            "left",
        )
        return joined.fillna({"unseen": True}).select(
            *POSITION_COLUMNS, "bot", "unseen", "score"
        )

    return enriching_sink(
        with_saved_score(tokenized, model_path), path, add_unseen_flag, "parquet"
    )


def _account_features() -> dict[str, Column]:
    log_edit_size = log1p(F.abs(length_delta()))
    span_seconds = F.max("timestamp") - F.min("timestamp")
    return {
        "volume": log(count("*")),
        "span": log1p(span_seconds),
        "mean_pause": log1p(span_seconds / count("*")),
        "minor_share": avg(col("minor").cast("int")),
        "article_share": avg((col("namespace") == 0).cast("int")),
        "mean_size": avg(log_edit_size),
        "size_spread": stddev_pop(log_edit_size),
        **{
            f"{event_type}_share": avg((col("type") == event_type).cast("int"))
            for event_type in KNOWN_TYPES
        },
        **{
            name: avg(when(is_save(), feature.cast("double")))
            for name, feature in comment_style_features().items()
        },
    }


def _event_tokens() -> Column:
    """Tokenize an event into its comment words plus one token per categorical feature. Nulls get their own token."""
    comment = coalesce("comment", lit(""))
    categorical_features = {
        "type": col("type"),
        "namespace": col("namespace"),
        "minor": col("minor"),
        "server": col("server_name"),
        "shape": shape(comment),
        "size": signum(length_delta()) * ceil(log2(F.abs(length_delta()) + 1)),
    }
    tokens = (
        concat_ws("", lit(f"{name}="), feature.cast("string"))
        for name, feature in categorical_features.items()
    )
    return concat(array(*tokens), words(comment))
