"""Model size on the driver stays bounded as the vocabulary grows, without dropping any tokens."""

from collections import Counter

import pytest
from pyspark.ml.classification import LogisticRegression

from hirevault.models import features, labels
from hirevault.models.offers import estimate_offers
from hirevault.sources.export import Export
from tests.support.shuffles import measure_result_bytes


@pytest.fixture
def widths(monkeypatch):
    """Record the feature count of each fitted classifier."""
    feature_counts = []
    original_fit = LogisticRegression.fit

    def fit_spy(estimator, df):
        model = original_fit(estimator, df)
        feature_counts.append(model.numFeatures)
        return model

    monkeypatch.setattr(LogisticRegression, "fit", fit_spy)
    return feature_counts


def test_learns_high_cardinality_employers_with_bounded_feature_count(spark, widths):
    train_df = spark.range(12_000, numPartitions=2).selectExpr(
        "array('area=1', 'employer=' || id) AS tokens",
        "string(id % 3) AS label",
        "4 AS weight",
    )
    predictions_df = labels.classify(
        train_df.withColumnRenamed("label", "truth"), train_df, labels.GRADE_PRIOR
    )
    # About one token in 16 has a hash collision.
    assert (
        predictions_df.filter(
            "predicted = truth AND confidence BETWEEN 0.4 AND 1"
        ).count()
        > 11_250
    )
    assert max(widths) < 10_000


def test_rare_features_contribute_to_offer_predictions(
    spark, medium_export, monkeypatch
):
    monkeypatch.setattr(features, "COMMON_FEATURES", 1)
    holdout_df = estimate_offers(Export(spark, medium_export)).filter(
        "held_out AND actual > 0"
    )
    assert holdout_df.selectExpr("corr(ln(predicted), ln(actual))").first()[0] > 0.3


def test_learns_large_title_vocabulary_with_bounded_feature_count(spark, widths):
    # Synthetic titles, each with a unique token. Every fifth row is an unlabelled title variant.
    vacancies_df = spark.range(50_000, numPartitions=2).selectExpr(
        "id AS vacancy_id",
        "IF(id % 5 = 0, 'HEAD  W', 'head w') || (id DIV 5) AS vacancy_name",
        "IF(id % 5 = 0, NULL, string(pmod(hash(id DIV 5), 2))) AS type",
    )
    is_correct = "predicted_type = string(pmod(hash(vacancy_id DIV 5), 2))"
    assert (
        labels.predict_types(vacancies_df).filter(f"held_out AND {is_correct}").count()
        > 9_700
    )
    assert max(widths) < 10_000


def make_weighted_tokens(spark, num_tokens):
    return spark.range(num_tokens, numPartitions=2).selectExpr(
        "array('w' || id) AS tokens", "1 + id % 7 AS weight"
    )


def test_feature_selection_result_size_does_not_grow_with_vocabulary(
    spark, several_partitions
):
    def measure_collected_bytes(num_tokens):
        return measure_result_bytes(
            spark,
            lambda: features.fit_vectorizer(make_weighted_tokens(spark, num_tokens)),
        )

    assert measure_collected_bytes(40_000) < 1.2 * measure_collected_bytes(10_000)


def test_common_features_have_highest_weights_across_partitions(
    spark, several_partitions
):
    tokens_df = make_weighted_tokens(spark, 40_000)
    vectorizer = features.fit_vectorizer(tokens_df)
    weights = Counter()
    for row in vectorizer.hashing.transform(tokens_df).collect():
        weights[int(row.hashes.indices[0])] += row.weight
    ranked_features = sorted(weights, key=lambda feature: (-weights[feature], feature))
    assert list(map(int, vectorizer.common)) == sorted(
        ranked_features[: features.COMMON_FEATURES]
    )
    assert vectorizer.has_rare
