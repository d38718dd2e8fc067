import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from remanso.llm.queries import held_out, read_table, toxicity_scores
from remanso.llm.ragged import Ragged
from remanso.llm.toxicity import (
    fit_non_negative_pu,
    score_toxicity,
    train_toxicity_model,
)
from remanso.session import session_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import NO_BROADCASTS, assert_rows, make_df, collect_rows


def text(seed, is_toxic):
    """Generate synthetic text, appending a placeholder insult if `is_toxic` is true."""
    return generate_text(seed, 60, vocabulary=500) + f", Insult{seed % 3}!" * is_toxic


@pytest.fixture(scope="module")
def model(spark):
    positives_df = corpus(spark, [text(seed, True) for seed in range(60)])
    return train_toxicity_model(
        positives_df,
        corpus(spark, [text(seed, seed % 5 == 0) for seed in range(100, 1100)]),
        0.2,
    )


def test_unlabelled_toxic_texts_are_not_learned_as_negatives(model):
    is_toxic = np.arange(100, 1100) % 5 == 0
    scores = model.score(
        pa.array([text(seed, seed % 5 == 0) for seed in range(100, 1100)])
    )
    assert scores[is_toxic].min() > 0.6 and scores[~is_toxic].max() < 0.3


def test_detects_insult_at_end_of_long_benign_text(model):
    benign_text = "calm words " * 200_000
    benign_score, toxic_score = model.score(
        pa.array([benign_text, benign_text + "“INSULT1”"])
    )
    assert benign_score < 0.3 < toxic_score


def test_negative_class_risk_stays_non_negative_with_separable_positives():
    positive_features = Ragged.of_lengths(np.arange(50), np.ones(50, int))
    unlabelled_features = Ragged.of_lengths(np.zeros(0, int), np.zeros(500, int))
    weights, bias = fit_non_negative_pu(
        positive_features, unlabelled_features, 50, prior=0.3, penalty=0
    )
    positive_scores = 1 / (1 + np.exp(-weights - bias))
    unlabelled_score = 1 / (1 + np.exp(-bias))
    assert unlabelled_score**2 - 0.3 * np.mean(positive_scores**2) > -0.01


def test_scores_every_edge_case_row(spark, model):
    docs = make_edge_case_corpus(spark)
    for scoring_model in (
        model,
        train_toxicity_model(docs.filter("doc_id = 8"), docs, 0.3),
    ):
        rows = score_toxicity(docs, scoring_model).collect()
        assert len(rows) == len(EDGE_CASE_ROWS) and all(
            0 <= row.score <= 1 for row in rows
        )
        assert dict(rows)[1] == dict(rows)[2] == min(row.score for row in rows)


def test_score_defaults_to_prior_without_positive_examples(spark):
    model = train_toxicity_model(
        make_edge_case_corpus(spark, []), make_edge_case_corpus(spark), 0.25
    )
    assert model.score(pa.array(["anything"])) == pytest.approx([0.25])
    assert_rows(score_toxicity(make_edge_case_corpus(spark, []), model), [])


def write_corpus(spark, data_dir, docs, labels):
    make_df(spark, "doc_id long, text string", docs).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, "doc_id long, toxic int", labels).coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_edge_case_scores_match_for_shuffle_and_broadcast_joins(spark, tmp_path):
    docs = [row[:2] for row in EDGE_CASE_ROWS] + [
        (seed, text(seed, seed % 5 == 0)) for seed in range(100, 600)
    ]
    edge_case_labels = [
        (None, 1),
        (1, 1),
        (2, 1),
        (3, None),
        (8, 1),
        (8, 1),
        (9, 1),
        (9, 0),
        (77, 1),
        (-(2**63), 1),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        docs,
        edge_case_labels + [(seed, int(seed % 5 == 0)) for seed in range(100, 600)],
    )
    with session_settings(spark, NO_BROADCASTS):
        shuffle_rows = (
            toxicity_scores(spark, data_dir).orderBy("doc_id", "score").collect()
        )
    broadcast_rows = (
        toxicity_scores(spark, data_dir).orderBy("doc_id", "score").collect()
    )
    assert len(shuffle_rows) == len(docs) and {
        row.predicted for row in shuffle_rows
    } == {0, 1}
    assert [row.score for row in shuffle_rows] == pytest.approx(
        [row.score for row in broadcast_rows]
    )


def test_recall_and_false_positives_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion = collect_rows(scored_df, "toxic", "predicted")
    assert (
        confusion[1, 1] > 0.8 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] < 0.03 * confusion[0, 0]
    )


def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    read_table(spark, data_dir).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    baseline_df, flipped_df = (
        toxicity_scores(spark, input_dir).select("doc_id", "score")
        for input_dir in (data_dir, str(tmp_path))
    )
    assert dict(flipped_df.collect()) == pytest.approx(dict(baseline_df.collect()))
