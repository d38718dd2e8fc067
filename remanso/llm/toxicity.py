"""Toxicity scoring with positive-unlabelled (PU) learning, which needs no confirmed non-toxic examples.

The classifier is linear in binary bag-of-words features and minimises the non-negative risk of Kiryo,
Niu, du Plessis and Sugiyama ("Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).
Weights are non-negative, so padding a toxic passage with harmless text cannot lower its score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remanso.llm.corpus import is_sampled, stored, select_texts
from remanso.llm.optimizer import Adam
from remanso.llm.ragged import Ragged
from remanso.llm.tasks import chunked_udf
from remanso.llm.words import Vocabulary, hash_word_tokens
from remanso.session import session_settings
from remanso.sources.workspace import temporary_tables


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier with one weight per vocabulary word. `bias` is the log-odds when no word matches."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(
            _compute_margins(
                _extract_features(hash_word_tokens(texts), self.vocabulary),
                self.weights,
                self.bias,
            )
        )


def train_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    sample_size: int = 10_000,
    max_words: int = 4096,
) -> ToxicityModel:
    """Train on confirmed `toxic` documents and `unlabelled` ones, of which the fraction `prior` is toxic.

    The model is fitted on about `sample_size` documents from each input, capped at twice the combined
    target. Its vocabulary holds up to `max_words` words most strongly associated with toxicity. If either
    sample is empty, the model predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    distinct_words_udf = chunked_udf(
        lambda chunk: hash_word_tokens(chunk).distinct().to_signed_lists(),
        "array<long>",
    )
    with temporary_tables():
        with session_settings(
            toxic.sparkSession, _build_bloom_filter_settings(sample_size)
        ):
            sample = _sample_examples(toxic, sample_size, is_toxic=True).union(
                _sample_examples(unlabelled, sample_size, is_toxic=False)
            )
            examples = stored(
                sample.select("is_toxic", distinct_words_udf("text").alias("words"))
            )
        class_counts = dict(examples.groupBy("is_toxic").count().collect())
        if len(class_counts) < 2:
            return ToxicityModel(Vocabulary.of([]), np.zeros(0), _log_odds(prior))
        vocabulary = _select_discriminative_words(
            examples, class_counts[True], class_counts[False], prior, max_words
        )
        features_udf = chunked_udf(
            lambda words: _extract_features(
                Ragged.of_hashes(words), vocabulary
            ).to_lists(),
            "array<int>",
        )
        table = (
            examples.select("is_toxic", features_udf("words").alias("features"))
            .limit(4 * sample_size)
            .toArrow()
        )
    features = Ragged.of_lists(table["features"].combine_chunks())
    is_toxic = table["is_toxic"].to_numpy()
    weights, bias = fit_non_negative_pu(
        features.take(np.flatnonzero(is_toxic)),
        features.take(np.flatnonzero(~is_toxic)),
        len(vocabulary),
        prior,
    )
    return ToxicityModel(vocabulary, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score` in [0, 1]. Null or empty text gets the model's lowest score."""
    return select_texts(docs).select(
        "doc_id", chunked_udf(model.score, "double")("text").alias("score")
    )


def fit_non_negative_pu(
    positives: Ragged,
    unlabelled: Ragged,
    num_features: int,
    prior: float,
    num_steps: int = 500,
    penalty: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to rows of feature indices, using the score's squared error as a bounded loss.

    The negative-class risk is estimated as the risk on the unlabelled rows minus `prior` times that on the
    positives. A true risk cannot be negative, so a negative estimate signals overfitting to the positives,
    and the step does gradient ascent on that estimate instead of descent on the total risk. L1 regularisation
    keeps spurious words at zero: a unit of weight costs `penalty` times the loss of one missed positive.
    """
    weights = np.zeros(num_features)
    bias = np.array(_log_odds(prior))
    optimizer = Adam([weights, bias])
    for step in range(num_steps):
        positive_scores, unlabelled_scores = (
            _sigmoid(_compute_margins(features, weights, bias))
            for features in (positives, unlabelled)
        )
        negative_risk = (unlabelled_scores**2).mean() - prior * (
            positive_scores**2
        ).mean()
        unlabelled_grads = (
            2 * unlabelled_scores**2 * (1 - unlabelled_scores) / len(unlabelled)
        )
        positive_grads = (
            -2 * prior * positive_scores * (1 - positive_scores) / len(positives)
        )
        if negative_risk < 0:
            positive_grads, unlabelled_grads = (
                -positive_grads * positive_scores,
                -unlabelled_grads,
            )
        weight_grads = penalty * prior / len(positives) + sum(
            np.bincount(features.values, margin_grads[features.rows], num_features)
            for features, margin_grads in (
                (positives, positive_grads),
                (unlabelled, unlabelled_grads),
            )
        )
        optimizer.step(
            [weight_grads, positive_grads.sum() + unlabelled_grads.sum()],
            rate=0.1 * (1 - step / num_steps),
        )
        # Words can only raise the score, so a text with no vocabulary words must not score above the prior.
        np.maximum(weights, 0, out=weights)
        np.minimum(bias, _log_odds(prior), out=bias)
    return weights, float(bias)


def _build_bloom_filter_settings(sample_size: int) -> dict[str, str]:
    """Return Spark settings for a runtime Bloom filter that prunes texts before the shuffle of a label join.

    By default, Spark injects one only above 10 GB of texts and below 10 MB of labels. The filter need not
    scale with the labels: once there are enough to saturate it, sampling already drops most texts.
    """
    config_prefix = "spark.sql.optimizer.runtime.bloomFilter"
    return {
        f"{config_prefix}.applicationSideScanSizeThreshold": "0",
        f"{config_prefix}.creationSideThreshold": "1g",
        f"{config_prefix}.expectedNumItems": str(20 * max(sample_size, 1)),
        f"{config_prefix}.numBits": str(100 * max(sample_size, 1)),
        # The remaining texts are few but slow to parse, so disable coalescing to preserve parallelism.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def _sample_examples(docs: DataFrame, sample_size: int, is_toxic: bool) -> DataFrame:
    return select_texts(
        docs.filter(is_sampled(sample_size / max(docs.count(), 1)))
    ).withColumn("is_toxic", F.lit(is_toxic))


def _select_discriminative_words(
    examples: DataFrame,
    num_positives: int,
    num_unlabelled: int,
    prior: float,
    max_words: int,
) -> Vocabulary:
    """Select words that are significantly more frequent in toxic texts, using a likelihood-ratio test (G-test)."""
    toxic_doc_freq = F.col("in_toxic")
    unlabelled_doc_freq = F.col("in_others")
    toxic_share = num_positives / (num_positives + num_unlabelled)

    def g_test_term(observed: Column, expected_share: float) -> Column:
        return F.when(
            observed > 0,
            2
            * observed
            * F.log(
                observed / ((toxic_doc_freq + unlabelled_doc_freq) * expected_share)
            ),
        ).otherwise(0.0)

    # Estimate P(toxic | word) with Bayes' rule.
    precision = (
        prior
        * (toxic_doc_freq / num_positives)
        / (F.greatest(unlabelled_doc_freq, F.lit(1)) / num_unlabelled)
    )
    ranked_words = (
        examples.select("is_toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.count_if("is_toxic").alias("in_toxic"),
            F.count_if(~F.col("is_toxic")).alias("in_others"),
        )
        .withColumn(
            "evidence",
            g_test_term(toxic_doc_freq, toxic_share)
            + g_test_term(unlabelled_doc_freq, 1 - toxic_share),
        )
        .filter(
            (toxic_doc_freq > 1)
            & (precision > (1 + prior) / 2)
            & (F.col("evidence") > _compute_significance_threshold(num_positives))
        )
        .orderBy(F.desc("evidence"), "word")
    )
    return Vocabulary.of(
        np.array([row.word for row in ranked_words.take(max_words)], np.int64).view(
            np.uint64
        )
    )


def _compute_significance_threshold(num_positives: int) -> float:
    """Return a threshold adjusted for multiple comparisons, since more examples mean more words to test."""
    return 1.5 * float(np.log(num_positives))


def _extract_features(words: Ragged, vocabulary: Vocabulary) -> Ragged:
    positions, vocab_indices = vocabulary.find(words.values)
    return Ragged(vocab_indices, words.keep(positions).offsets).distinct()


def _compute_margins(features: Ragged, weights: np.ndarray, bias: float) -> np.ndarray:
    return Ragged(weights[features.values], features.offsets).sums() + bias


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _log_odds(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
