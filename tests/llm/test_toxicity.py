from __future__ import annotations

import pyarrow as pa

from changetide.llm import queries
from changetide.llm.toxicity import ToxicityClassifier
from changetide.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    features,
    normalize_words,
)
from tests.compare import rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    compute_holdout_recall,
    generate_text,
    generate_words,
)

# All insults in this file are synthetic test data.


def extract_features(*texts: str, lexicon: Lexicon = Lexicon()) -> list[dict]:
    (feature_vectors,) = features(lexicon, pa.array(texts, pa.string()))
    return [dict(zip(FEATURES, values)) for values in feature_vectors.to_pylist()]


def generate_toxic_text(seed: int) -> str:
    return " ".join(f"zorb{suffix}" for suffix in generate_words(seed, 4))


def test_normalizes_obfuscated_words():
    obfuscated = pa.array(["1d!0t!", "I.d.i.o.t", "$tupid,", "(Fine)", "Élan", "..."])
    assert normalize_words(obfuscated).to_pylist() == [
        "idiot",
        "idiot",
        "stupid",
        "fine",
        "élan",
        "",
    ]


def test_features_match_hand_computed_values():
    text = "YOU are an 1diot! one two three zorbish four loser"
    (actual,) = extract_features(text, lexicon=Lexicon(likely=("zorb-",)))
    assert {name: value for name, value in actual.items() if name != "log_words"} == {
        **{"sure_in_passage": 2, "sure_density": 0.2, "sure_in_window": 2},
        **{"likely_in_passage": 3, "likely_density": 0.3, "likely_in_window": 3},
        **{"second_person_density": 0.1, "aimed_count": 1, "aimed_share": 1 / 3},
        **{"capitals_rate": 0.1, "exclamation_rate": 0.1, "punctuation_rate": 0.1},
        **{"obfuscation_rate": 0.1, "obfuscated_hits": 1},
    }


def test_proximity_features_do_not_cross_document_boundaries():
    before, empty, after = extract_features("idiot a b c d e you", "", "idiot")
    assert (before["aimed_count"], after["aimed_count"], after["sure_in_window"]) == (
        0,
        0,
        1,
    )
    assert set(empty.values()) == {0} and extract_features("") == [empty]


def test_learns_toxic_stem_and_detects_it_among_edge_case_rows(spark, out):
    texts = (
        f"{generate_text(n, 5 + n * n // 20)} {generate_toxic_text(n) if n % 4 == 0 else ''}"
        for n in range(200)
    )
    train_df = create_documents_df(spark, enumerate(texts))
    labels_df = spark.range(200).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    ToxicityClassifier.fit(train_df, labels_df).save(spark, out)
    classifier = ToxicityClassifier.load(spark, out)
    assert "zorb-" in classifier.lexicon.sure

    input_rows = [*EDGE_CASE_ROWS, (8, f"{LONG_TEXT} {generate_toxic_text(900)}")]
    ids, scores = zip(*rows(classifier.score(create_documents_df(spark, input_rows))))
    assert list(ids) == [doc_id for doc_id, _ in input_rows]
    assert 0 <= min(scores) and max(scores[:-1]) < 0.3 and 0.7 <= scores[-1] <= 1
    assert classifier.score(create_documents_df(spark, [])).isEmpty()


def test_scores_default_to_one_half_without_training_data(spark):
    classifier = ToxicityClassifier.fit(
        create_documents_df(spark, []),
        spark.sql("SELECT 1L AS doc_id, int(NULL) AS toxic"),
    )
    assert rows(
        classifier.score(create_documents_df(spark, [(1, "idiot"), (2, None)]))
    ) == [(1, 0.5), (2, 0.5)]


def test_query_meets_holdout_recall_thresholds(spark, larger_dir):
    clean_recall, toxic_recall = compute_holdout_recall(
        queries.toxicity_scores(spark, larger_dir), larger_dir, "toxic"
    )
    assert clean_recall >= 0.99 and toxic_recall >= 0.9
