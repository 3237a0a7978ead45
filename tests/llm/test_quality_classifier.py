import numpy as np
import pandas as pd
import pytest

from ordermart.llm.quality_classifier import (
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from ordermart.llm.rule_ensemble import Condition, RuleEnsemble, fit_rule_ensemble
from tests.llm.corpus import edge_case_rows, generate_text, table

LABELS_SCHEMA = "doc_id long, quality int"


def make_document_text(seed: int) -> str:
    """Generate prose for even seeds and one of three kinds of low-quality text for odd seeds."""
    text = generate_text(60 + seed % 50, seed)
    return {
        1: text.replace(" ", "### "),
        3: text.upper().replace(" ", "!! "),
        5: text[:20] * 30,
    }.get(seed % 6, text)


@pytest.fixture(scope="module")
def model(spark) -> RuleEnsemble:
    docs_df = table(
        spark,
        [(1000 + n, make_document_text(n)) for n in range(300)] + edge_case_rows(),
    )
    labels = [(1000 + n, 1 - n % 2) for n in range(300)] + [
        (1001, 1),
        (1002, None),
        (None, 1),
        (7, 0),
        (1004, 5),
    ]
    return train_quality_model(
        docs_df, table(spark, labels, LABELS_SCHEMA), sample_rows=200
    )


def test_learns_conjunction_with_few_rules_despite_label_noise(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = ((features.a > 0.5) & (features.b < 0.6)).to_numpy()
    noisy_labels = true_labels ^ (rng.random(6000) < 0.05)
    ensemble = fit_rule_ensemble(
        {name: features[name].values[:4000] for name in "abcd"},
        noisy_labels[:4000],
        penalty=0.005,
    )
    assert len(ensemble.weights) <= 8
    scores = (
        spark.createDataFrame(features[4000:])
        .select(ensemble.probability())
        .toArrow()[0]
        .to_numpy()
    )
    assert ((scores > 0.5) == true_labels[4000:]).mean() > 0.98


def test_rules_compile_to_probability_expression(spark):
    ensemble = RuleEnsemble(
        -1.0, {(Condition("x", True, 2.0), Condition("y", False, 5.0)): 3.0}
    )
    features_df = spark.createDataFrame(
        [(3.0, 5.0), (2.0, 5.0), (3.0, 6.0)], "x double, y double"
    )
    expected = [1 / (1 + np.exp(-logit)) for logit in (2, -1, -1)]
    assert [
        score for (score,) in features_df.select(ensemble.probability()).collect()
    ] == pytest.approx(expected)
    assert str(ensemble) == "-1.00 always\n+3.00 if x > 2 and y <= 5"


def test_drops_only_low_quality_documents_on_unseen_data(spark, model):
    docs_df = table(spark, [(n, make_document_text(n)) for n in range(600, 660)])
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(600, 660, 2)
    )


def test_scores_every_edge_case_row(spark, model):
    scores = score_quality(table(spark, edge_case_rows()), model).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in edge_case_rows()]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    assert scores[0].score == scores[1].score


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.99), ([(1, 1)], 0.99), ([(1, 0)], 0.01)]
)
def test_score_is_constant_without_both_label_classes(spark, labels, score):
    docs_df = table(spark, [(1, "some text")])
    constant_model = train_quality_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert score_quality(docs_df, constant_model).first().score == pytest.approx(score)
