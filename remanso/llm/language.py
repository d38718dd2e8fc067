"""Language identification with a byte-level bidirectional GRU."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remanso.functions.sizing import spread_for_parsing
from remanso.llm.corpus import (
    build_document_key,
    is_sampled,
    select_texts,
    sanitize_text,
)
from remanso.llm.gru import PAD_BYTE, BidirectionalGru
from remanso.llm.optimizer import Adam
from remanso.llm.ragged import Ragged, concat_ranges
from remanso.llm.tasks import chunked_udf

UNDETERMINED = "und"

_WINDOW_BYTES = 128
_INFERENCE_BATCH_SIZE = 1024
_SNIPPET_CHARS = 400
_TRAINING_WINDOW_BYTES = 48
_TRAINING_BATCH_SIZE = 128
_IS_LETTER_BYTE = np.array(
    [code != PAD_BYTE and (chr(code).isalpha() or code > 127) for code in range(256)],
    np.float32,
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. With no training data, the only class is `und`."""

    languages: list[str]
    network: BidirectionalGru

    def classify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its probability, averaged over all letter positions."""
        pooled = np.zeros((len(texts), len(self.languages)))
        for text_indices, windows, probabilities in self._read(Ragged.of_bytes(texts)):
            np.add.at(
                pooled,
                text_indices,
                np.einsum("tcl,tl->cl", probabilities, _IS_LETTER_BYTE.take(windows)).T,
            )
        scores = pooled.max(axis=1) / np.maximum(pooled.sum(axis=1), 1e-9)
        return pa.array(self.languages).take(pooled.argmax(axis=1)), scores.round(5)

    def label_bytes(self, texts: pa.Array) -> Ragged:
        """Return the index of the most likely language for every byte of each text."""
        text_bytes = Ragged.of_bytes(texts)
        labels = [
            probs.argmax(axis=1).T[windows.T != PAD_BYTE]
            for _, windows, probs in self._read(text_bytes)
        ]
        return Ragged(
            np.concatenate([np.zeros(0, np.int16), *labels], dtype=np.int16),
            text_bytes.offsets,
        )

    def _read(
        self, texts: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run inference over fixed-size windows, yielding batches of (text indices, windows, probabilities)."""
        window_counts = -(-texts.lengths // _WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = texts.offsets[text_indices] + _WINDOW_BYTES * concat_ranges(
            0, window_counts
        )
        for batch_start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            positions = starts[batch] + np.arange(_WINDOW_BYTES)[:, None]
            in_bounds = positions < texts.offsets[text_indices[batch] + 1]
            windows = np.where(
                in_bounds, texts.values.take(positions, mode="clip"), np.uint8(PAD_BYTE)
            )
            yield text_indices[batch], windows, self.network.probabilities(windows)


def train_language_model(
    docs: DataFrame,
    sample_size: int = 8000,
    hidden_size: int | None = None,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the rows with a non-null `lang` and at least one letter.

    The network is fitted on about `sample_size` snippets of 400 characters (at most twice that many),
    taken at random offsets and balanced across languages. `hidden_size` is the hidden state size per
    direction; by default it scales with the number of languages.
    """
    snippets = _sample_snippets(docs, sample_size)
    languages = sorted(snippets) or [UNDETERMINED]
    rng = np.random.default_rng(seed)
    network = BidirectionalGru.random(
        hidden_size or max(8, round(4 * len(languages) ** 0.5)), len(languages), rng
    )
    if len(languages) > 1:
        examples = Ragged.of_bytes(
            pa.array(["\n".join(snippets[language]) + "\n" for language in languages])
        )
        optimizer = Adam(network.parameters)
        for step in range(steps):
            _, gradients = network.loss_and_gradients(
                *_sample_training_batch(examples, rng)
            )
            optimizer.step(gradients, rate=0.04 * (1 - step / steps))
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row. Null texts and texts without letters get `und` and 0.

    The network processes the full text in 128-byte windows and classifies every position.
    """
    predictions = select_texts(docs).withColumn(
        "found", _classify_language(model, F.col("text"))
    )
    is_identified = _has_letter(F.col("text")) & (
        F.col("found.language") != UNDETERMINED
    )
    return predictions.select(
        "doc_id",
        F.when(is_identified, F.col("found.language"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(is_identified, F.col("found.score")).otherwise(0.0).alias("score"),
    )


def predict_byte_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id` and `labels` for each row, with one index into `model.languages` per UTF-8 byte."""
    label_udf = chunked_udf(
        lambda chunk: model.label_bytes(chunk).to_lists(), "array<short>"
    )
    return select_texts(docs).select("doc_id", label_udf("text").alias("labels"))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows that contain a letter and score at least `min_score`, optionally restricted to `languages`.

    A model with no training data drops only the rows without letters.
    """
    prediction = _classify_language(model, sanitize_text())
    is_allowed = prediction["language"].isin(languages) if languages else F.lit(True)
    return spread_for_parsing(docs).filter(
        _has_letter(sanitize_text()) & is_allowed & (prediction["score"] >= min_score)
    )


def _classify_language(model: LanguageModel, text: Column) -> Column:
    return chunked_udf(model.classify, "struct<language: string, score: double>")(text)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_snippets(docs: DataFrame, sample_size: int) -> dict[str, list[str]]:
    lang = F.col("lang").cast("string")
    text = sanitize_text()
    labelled = docs.filter(lang.isNotNull() & _has_letter(text))
    counts = (
        labelled.groupBy(lang.alias("lang"))
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(sample_size)
    )
    if not counts:
        return {}
    fractions = chain.from_iterable(
        (language, sample_size / len(counts) / count) for language, count in counts
    )
    start = (
        F.pmod(
            F.xxhash64(build_document_key()),
            F.greatest(F.length(text) - _SNIPPET_CHARS, F.lit(1)),
        )
        + 1
    )
    sample = labelled.filter(
        is_sampled(F.create_map(*map(F.lit, fractions))[lang])
    ).select(
        lang.alias("lang"),
        F.substring(text, start.cast("int"), _SNIPPET_CHARS).alias("snippet"),
    )
    snippets = defaultdict(list)
    for language, snippet in sample.orderBy(F.xxhash64("snippet"), "lang").take(
        2 * sample_size
    ):
        snippets[language].append(snippet)
    return snippets


def _sample_training_batch(
    examples: Ragged, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample random windows with per-byte labels. About one in eight splices two randomly chosen languages."""
    timesteps = np.arange(_TRAINING_WINDOW_BYTES)[:, None]
    first, second = rng.integers(len(examples), size=(2, _TRAINING_BATCH_SIZE))
    labels = np.where(
        timesteps < rng.integers(8 * _TRAINING_WINDOW_BYTES, size=_TRAINING_BATCH_SIZE),
        first,
        second,
    )
    positions = (
        rng.integers(2**40, size=_TRAINING_BATCH_SIZE) + timesteps
    ) % examples.lengths[labels]
    return examples.values[examples.offsets[labels] + positions], labels
