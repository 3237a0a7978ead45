import numpy as np
import pyarrow as pa
import pytest

from ordermart.llm.language_id import identify_languages, train_language_model
from tests.llm.corpus import edge_case_rows, generate_text, table

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages with partially overlapping syllables.
SYLLABLES = {
    "aa": "ka lo mi ne ru sa",
    "bb": "ka lo sch ung ei tz",
    "cc": "mi ne eau ç oi è",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(120, n, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(150)
    ]
    rows += [
        (1, None, "aa"),
        (2, "123 ...", "dd"),
        (None, "ka lo", "aa"),
        *((*row, None) for row in edge_case_rows()),
    ]
    return train_language_model(table(spark, rows, SCHEMA), sample_passages=600)


def test_identifies_unseen_texts_case_insensitively(spark, model):
    samples = [
        (lang, generate_text(40, 900 + n, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    rows = [(n, text.upper() if n % 2 else text) for n, (_, text) in enumerate(samples)]
    predictions = identify_languages(table(spark, rows), model).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert [(row.language, row.rejected) for row in predictions] == [
        (lang, False) for lang, _ in samples
    ]


def test_confidence_is_calibrated_and_rejection_improves_precision(model):
    texts = [
        generate_text(1 + n % 2, 5000 + n, syllables)
        for syllables in SYLLABLES.values()
        for n in range(700)
    ]
    language_ids, confidence, rejected = model.classify(pa.array(texts))
    is_correct = language_ids == np.repeat([0, 1, 2], 700)
    assert is_correct.mean() < 0.97
    assert confidence.mean() == pytest.approx(is_correct.mean(), abs=0.04)
    assert (
        is_correct[~rejected].mean() > is_correct.mean() > is_correct[rejected].mean()
    )


def test_rejects_unknown_languages(model):
    assert model.classify(
        pa.array(
            [
                generate_text(200, 1, "при вет мир да нет"),
                generate_text(200, 1, "xy qw zz jh"),
            ]
        )
    )[2].all()


def test_classification_uses_full_text(model):
    text = f"{generate_text(3000, 1, SYLLABLES['aa'])} {generate_text(30_000, 2, SYLLABLES['bb'])}"
    assert model.classify(pa.array([text]))[0].tolist() == [1]


def test_handles_edge_case_rows_and_degenerate_training_sets(spark, model):
    docs_df = table(spark, [*edge_case_rows(), (1, "12 + 3 = 15 🙂")])
    predictions = identify_languages(docs_df, model).collect()
    assert len(predictions) == docs_df.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [row.doc_id for row in predictions if row[1:] == ("und", 0, True)] == [
        101,
        102,
        103,
        None,
        1,
    ]
    empty_model = train_language_model(table(spark, [], SCHEMA))
    assert {
        row.language for row in identify_languages(docs_df, empty_model).collect()
    } == {"und"}
    single_row_model = train_language_model(table(spark, [(1, "a", "xx")], SCHEMA))
    assert {
        row.language for row in identify_languages(docs_df, single_row_model).collect()
    } == {"und", "xx"}
