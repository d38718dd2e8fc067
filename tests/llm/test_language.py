import numpy as np
import pyarrow as pa
import pytest

from remanso.llm.gru import PAD_BYTE, BidirectionalGru
from remanso.llm.language import (
    identify_languages,
    filter_by_language,
    predict_byte_languages,
    train_language_model,
)
from remanso.llm.queries import language_id, read_table
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    corpus,
    make_edge_case_corpus,
)
from tests.support import assert_rows, make_df

# Two synthetic languages with the same letters in a different order, so byte frequencies cannot distinguish them.
RISING, FALLING = "abc abcd bcd ", "cba dcba dcb "


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, RISING * 50, "up", None),
        (2, FALLING * 50, "down", None),
        (3, FALLING * 50, None, None),
    ]
    return train_language_model(make_df(spark, DOCUMENT_SCHEMA, rows), steps=120)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BidirectionalGru.random(3, 3, rng, np.float64)
    windows = rng.integers(4, size=(6, 5), dtype=np.uint8)
    labels = rng.integers(3, size=(6, 5))
    for parameter, gradient in zip(
        network.parameters, network.loss_and_gradients(windows, labels)[1], strict=True
    ):
        direction = rng.normal(size=parameter.shape)
        losses = []
        for step in (1e-6, -2e-6, 1e-6):
            parameter += step * direction
            losses.append(network.loss_and_gradients(windows, labels)[0])
        assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
            (gradient * direction).sum(), rel=1e-5
        )


def test_padding_does_not_affect_probabilities():
    network = BidirectionalGru.random(4, 2, np.random.default_rng(0))
    padded = np.array([[*b"text", PAD_BYTE, PAD_BYTE]], np.uint8).T
    assert network.probabilities(padded)[:4] == pytest.approx(
        network.probabilities(padded[:4]), abs=1e-6
    )


def test_classification_uses_full_text(model):
    languages, scores = model.classify(
        pa.array([RISING * 10_000 + FALLING * 30_000, RISING])
    )
    assert languages.to_pylist() == ["down", "up"]
    assert scores == pytest.approx([0.75, 1], abs=0.05)


def test_predicts_language_for_every_byte(spark, model):
    (row,) = predict_byte_languages(
        corpus(spark, [RISING * 20 + FALLING * 20]), model
    ).collect()
    expected = np.repeat(
        [model.languages.index("up"), model.languages.index("down")], 260
    )
    assert np.mean(row.labels == expected) > 0.98


def test_texts_without_letters_are_undetermined(spark):
    docs = make_edge_case_corpus(spark)
    model = train_language_model(docs, steps=30)
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = {
        row.doc_id: row.score
        for row in predictions
        if row.lang_pred not in ("en", "fr")
    }
    assert undetermined == dict.fromkeys([1, 2, 3, -(2**63)], 0.0)
    filtered_df = filter_by_language(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.count() == len(EDGE_CASE_ROWS) - 4
    )


def test_filters_by_language_and_min_score(spark, model):
    docs = corpus(spark, [RISING * 9, FALLING * 9, RISING * 5 + FALLING * 4])
    assert_rows(filter_by_language(docs, model, 0.8, ["up"]).select("doc_id"), [(0,)])


def test_all_texts_are_undetermined_without_training_data(spark):
    model = train_language_model(make_edge_case_corpus(spark, []))
    assert_rows(identify_languages(corpus(spark, ["text"]), model), [(0, "und", 0.0)])
    assert_rows(identify_languages(make_edge_case_corpus(spark, []), model), [])
    assert_rows(filter_by_language(corpus(spark, ["text", "12"]), model), [(0, "text")])


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = (
        language_id(spark, data_dir)
        .join(read_table(spark, data_dir), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert (
        len(rows) > 200 and np.mean([row.lang == row.lang_pred for row in rows]) > 0.97
    )
