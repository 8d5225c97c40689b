"""A toxicity classifier: gradient-boosted trees over dense features, calibrated by isotonic regression.

The feature lexicon is seeded with a few English insults and extended from the labelled data with
words and stems in any language. Examples are split into folds, and their features are computed with
an out-of-fold lexicon, so the trees learn how well a lexicon generalizes to unseen text. One fold
is held out from tree training for calibration.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    count_if,
    desc,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sign,
    sqrt,
    when,
    xxhash64,
)

from changetide.llm.corpus import select_id_and_text
from changetide.llm.labels import labelled_sample
from changetide.llm.steps import stored
from changetide.llm.tasks import map_column
from changetide.llm.toxicity_features import (
    INSULTS,
    STEM_LENGTHS,
    STEM_MARKER,
    Lexicon,
    distinct_plain_words,
    features,
)
from changetide.storage.folders import Folder
from changetide.storage.scratch import cached, tidy_scratch

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 20_000
NUM_FOLDS = 4
NUM_TREES = 20
TREE_DEPTH = 2

# Minimum fraction of a term's occurrences that must be in toxic texts, at 95% confidence.
SURE_TERM_THRESHOLD = 0.75
LIKELY_TERM_THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityClassifier:
    """A lexicon and a model that maps its features to a ``score``. Scoring requires no shuffle."""

    lexicon: Lexicon
    model: PipelineModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_rows: int = MAX_TRAINING_ROWS,
        max_terms: int = MAX_TERMS,
    ) -> ToxicityClassifier:
        """Train on a ``labelled_sample`` of at most ``max_rows`` untruncated texts.

        Up to ``max_terms`` terms are added to the lexicon, ranked by frequency in toxic texts. If the
        training folds have fewer than two classes, every text is scored with the smoothed label mean,
        which is 0.5 when there are no labels.
        """
        with tidy_scratch():
            sample_df = labelled_sample(docs, labels, label, max_rows).withColumn(
                "lot", xxhash64("text")
            )
            sample_df = sample_df.withColumn("fold", pmod("lot", lit(NUM_FOLDS)))
            sample_df = stored(sample_df, "examples")
            label_counts = sample_df.groupBy("fold", "label").count().collect()
            if len({row.label for row in label_counts if row.fold}) < 2:
                mean = (sum(row["count"] * row.label for row in label_counts) + 1) / (
                    sum(row["count"] for row in label_counts) + 2
                )
                constant_scorer = SQLTransformer(
                    statement=f"SELECT *, double({mean}) AS score FROM __THIS__"
                )
                return cls(Lexicon(), PipelineModel([constant_scorer]))

            lexicon, out_of_fold_lexicons = _learn_lexicons(sample_df, max_terms)
            fold_dfs = [
                _with_features(
                    sample_df.filter(col("fold") == fold), out_of_fold_lexicons[fold]
                )
                for fold in range(NUM_FOLDS)
            ]
            return cls(
                lexicon, _fit_model(reduce(DataFrame.union, fold_dfs[1:]), fold_dfs[0])
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` for each row: the calibrated probability of label 1, based only on the text.

        Null or empty texts are scored with an all-zero feature vector. Long texts are processed in full,
        with lexicon features taken from the most toxic passage. Rows are scored independently,
        regardless of id. Extra columns are ignored, and empty input produces empty output.
        """
        return self.model.transform(
            _with_features(select_id_and_text(docs), self.lexicon)
        ).select("doc_id", "score")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the lexicon and model to a new folder."""
        folder = Folder(spark, path)
        self.model.save((folder / "model").path)
        (folder / "lexicon.json").write_bytes(json.dumps(self.lexicon).encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityClassifier:
        folder = Folder(spark, path)
        tiers = json.loads((folder / "lexicon.json").read_bytes())
        return cls(
            Lexicon(*map(tuple, tiers)), PipelineModel.load((folder / "model").path)
        )


def _with_features(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    features_df = map_column(
        df, "text", partial(features, lexicon), "features array<double>"
    )
    return features_df.withColumn("features", array_to_vector("features"))


def _learn_lexicons(
    sample_df: DataFrame, max_terms: int
) -> tuple[Lexicon, list[Lexicon]]:
    """Build the full lexicon and one out-of-fold lexicon per fold. Terms count once per distinct word in a text."""
    words_df = map_column(
        sample_df.select("fold", "label", "text"),
        "text",
        distinct_plain_words,
        "words array<string>",
    )
    words_df = words_df.select("fold", "label", explode("words").alias("word")).filter(
        col("word") != ""
    )
    count_exprs = {
        f"uses_{fold}": count_if(col("fold") == fold) for fold in range(NUM_FOLDS)
    }
    count_exprs |= {
        f"toxic_{fold}": count_if((col("fold") == fold) & (col("label") == 1))
        for fold in range(NUM_FOLDS)
    }
    word_counts_df = words_df.groupBy("word").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )

    word = col("word")
    stems = [
        when(length(word) >= size, concat(word.substr(1, size), lit(STEM_MARKER)))
        for size in STEM_LENGTHS
    ]
    terms_df = word_counts_df.withColumn(
        "term", explode(array("word", *stems))
    ).dropna()
    term_counts_df = terms_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )

    held_out_folds = [*range(NUM_FOLDS), None]
    lower_bounds = array(
        *(
            _toxic_share_lower_bound(
                fold for fold in range(NUM_FOLDS) if fold != held_out
            )
            for held_out in held_out_folds
        )
    )
    toxic_count = sum(col(f"toxic_{fold}") for fold in range(NUM_FOLDS))
    term_stats_df = term_counts_df.select(
        "term", lower_bounds.alias("shares"), toxic_count.alias("toxic")
    )
    top_terms = (
        term_stats_df.filter(array_max("shares") >= LIKELY_TERM_THRESHOLD)
        .orderBy(desc("toxic"), "term")
        .take(max_terms)
    )
    top_terms = _prune_broad_stems(top_terms)
    *out_of_fold_lexicons, lexicon = (
        Lexicon(
            sure=(
                *INSULTS,
                *(
                    row.term
                    for row in top_terms
                    if row.shares[index] >= SURE_TERM_THRESHOLD
                ),
            ),
            likely=tuple(
                row.term
                for row in top_terms
                if LIKELY_TERM_THRESHOLD <= row.shares[index] < SURE_TERM_THRESHOLD
            ),
        )
        for index in range(len(held_out_folds))
    )
    return lexicon, out_of_fold_lexicons


def _prune_broad_stems(terms: list[Row]) -> list[Row]:
    """Drop a stem if a longer one covers at least 90% of its toxic occurrences, as it would mostly add false positives."""
    longer_stem_counts: dict[str, int] = {}
    for row in terms:
        if row.term.endswith(STEM_MARKER):
            shorter_stem = row.term.removesuffix(STEM_MARKER)[:-1] + STEM_MARKER
            longer_stem_counts[shorter_stem] = max(
                longer_stem_counts.get(shorter_stem, 0), row.toxic
            )
    return [
        row for row in terms if longer_stem_counts.get(row.term, 0) < 0.9 * row.toxic
    ]


def _toxic_share_lower_bound(folds: Iterable[int]) -> Column:
    """Return the Wilson lower bound on a term's toxic share, or 0 if fewer than two ``folds`` have toxic occurrences."""
    count_pairs = [(col(f"toxic_{fold}"), col(f"uses_{fold}")) for fold in folds]
    toxic_count, total_count = (sum(columns) for columns in zip(*count_pairs))
    num_toxic_folds = sum(sign(count) for count, _ in count_pairs)
    z = 1.96
    margin = z * sqrt(
        toxic_count * (total_count - toxic_count) / greatest(total_count, lit(1))
        + z**2 / 4
    )
    lower_bound = (toxic_count + z**2 / 2 - margin) / (total_count + z**2)
    return when(num_toxic_folds >= 2, lower_bound).otherwise(0.0)


def _fit_model(train_df: DataFrame, calibration_df: DataFrame) -> PipelineModel:
    # Sample half of the features at each split so that predictions do not rely on a single best-fitting threshold.
    gbt = GBTClassifier(
        maxIter=NUM_TREES,
        maxDepth=TREE_DEPTH,
        stepSize=0.2,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.5",
        seed=0,
    )
    # One sorted partition makes training deterministic. It stays small: a bounded sample with few features per row.
    with cached(
        train_df.repartition(1).sortWithinPartitions("lot", "label")
    ) as sorted_df:
        gbt_model = (
            gbt.setCheckpointInterval(-1)
            .fit(sorted_df)
            .setPredictionCol("")
            .setRawPredictionCol("")
        )

    # Add synthetic examples at probabilities 0 and 1 to keep calibration valid if the fold is tiny or has one class.
    synthetic_df = train_df.sparkSession.createDataFrame(
        [(Vectors.dense(1 - label, label), label) for label in (0, 1)]
    )
    predictions_df = (
        gbt_model.transform(calibration_df)
        .select("probability", "label")
        .union(synthetic_df.coalesce(1))
    )
    calibration_model = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    ).fit(predictions_df)
    return PipelineModel([gbt_model, calibration_model])
