"""Topic modeling of edit comments."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from changetide.functions.text import words
from changetide.models import lda
from changetide.operators.events import filter_not_null, filter_saves
from changetide.operators.joins import null_safe_join
from changetide.operators.ranking import first_per_key
from changetide.storage.scratch import materialize
from changetide.storage.versions import empty_dataframe

TOPIC_MIX_SCHEMA = (
    "server_name string, topic int, top_words string, comments bigint, share double"
)
WIKI_LINK_PATTERN = r"\[\[[^\[\]]*\]\]"
NUM_TOP_WORDS = 8


def fit_comment_topics(
    events: DataFrame,
    topics: int = 10,
    num_features: int = 2**16,
    iterations: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Fit a latent Dirichlet allocation (LDA) model on save comments and return each server's topic distribution.

    Returns one row per server and topic, with the topic's eight ``top_words``, the server's number
    of ``comments`` containing at least one word, and the topic's mean ``share`` of those comments.
    Wiki links are stripped because they name pages and users rather than describe the edit. Words
    are hashed into ``num_features`` buckets, and each iteration draws from all comments.
    """
    tokenized = (
        filter_not_null(filter_saves(events), "server_name", "comment")
        .groupBy(
            "server_name",
            words(regexp_replace("comment", WIKI_LINK_PATTERN, " ")).alias("words"),
        )
        .count()
    )
    # Duplicate comments form one document per server, so tool-generated boilerplate cannot dominate the model.
    comments = materialize(tokenized, "comments").filter(size("words") > 0)
    if comments.isEmpty():
        return empty_dataframe(events.sparkSession, TOPIC_MIX_SCHEMA)

    hashed = comments.withColumn(
        "words", transform("words", lambda word: xxhash64(word))
    )
    vectors = (
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features)
        .transform(hashed)
        .drop("words")
    )
    # Inference is expensive relative to the input size, so repartition to use every core.
    documents = materialize(
        vectors.repartition(events.sparkSession.sparkContext.defaultParallelism),
        "comment-vectors",
    )
    model = lda.fit(documents, topics, iterations, seed)
    topic_mix = (
        model.transform(documents)
        .select("server_name", "count", posexplode("shares").alias("topic", "share"))
        .groupBy("server_name", "topic")
        .agg(
            F.sum("count").alias("comments"),
            (F.sum(col("share") * col("count")) / F.sum("count")).alias("share"),
        )
    )
    labeled = null_safe_join(
        topic_mix, _top_words(model, comments, num_features), ["topic"], "left"
    ).fillna({"top_words": ""})
    return labeled.select(
        "server_name",
        (col("topic") + 1).alias("topic"),
        "top_words",
        "comments",
        "share",
    )


def _top_words(
    model: lda.TopicModel, comments: DataFrame, num_features: int
) -> DataFrame:
    """Return ``(topic, top_words)``, labeling each feature with the most frequent word ``HashingTF`` maps to it."""
    by_topic = posexplode(lit(model.leading_features(NUM_TOP_WORDS))).alias(
        "topic", "features"
    )
    by_rank = posexplode("features").alias("place", "feature")
    top_features = (
        comments.sparkSession.range(1).select(by_topic).select("topic", by_rank)
    )
    counts = comments.select(explode("words").alias("word")).groupBy("word").count()
    counts = counts.withColumn(
        "feature", pmod(F.hash(xxhash64("word")), lit(num_features))
    )
    labels = first_per_key(
        counts.join(broadcast(top_features), "feature"),
        ["topic", "place"],
        [desc("count"), "word"],
    )
    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    return labels.groupBy("topic").agg(array_join(ranked_words, " ").alias("top_words"))
