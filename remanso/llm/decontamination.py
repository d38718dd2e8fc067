"""Detect and remove training documents that contain benchmark items.

Items are indexed by word bigrams. Every passage of every document is run as a BM25 query, and each
retrieved item is verified by the passage's word trigram overlap with its question and answer.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from remanso.functions.frames import create_empty_df
from remanso.llm.bm25 import Bm25Index, CollectionStats
from remanso.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    build_document_key,
    key_by_document,
    stored,
    select_texts,
    sanitize_text,
)
from remanso.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from remanso.llm.tasks import chunked_udf, map_chunks
from remanso.llm.words import hash_ngrams, hash_word_tokens, hash_sliding_windows

_TERM_WORDS = 2
_OVERLAP_WORDS = 3
_MIN_STRIDE = 64
_LEAK_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, item_id long, first_word long, score double, "
    "question_overlap double, answer_overlap double"
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection.

    An item is a candidate for a passage if its BM25 score is at least `min_score` times the score of the
    question itself. It is a leak if the passage contains at least `min_overlap` of the question, or of the
    question and answer combined. With `require_answer`, the answer must also reach `min_overlap`. Questions
    shorter than `min_words` words are indistinguishable from ordinary text and never match.
    """

    min_score: float = 0.3
    min_overlap: float = 0.5
    require_answer: bool = False
    min_words: int = 5


@dataclass(frozen=True)
class IndexedItems:
    """Benchmark items with their BM25 index. Each row of `words` is a question followed by its answer."""

    ids: list[int | None]
    words: Ragged
    question_lengths: np.ndarray
    strides: np.ndarray
    index: Bm25Index
    rules: LeakRules

    @classmethod
    def of(
        cls, items: pa.Table, stats: CollectionStats, rules: LeakRules
    ) -> "IndexedItems":
        words, terms = (
            Ragged.of_hashes(items[name].combine_chunks())
            for name in ("words", "terms")
        )
        question_lengths = items["question_length"].to_numpy()
        index = Bm25Index.build(
            terms,
            concat_ranges(_TERM_WORDS, terms.lengths) <= question_lengths[terms.rows],
            stats,
        )
        strides = 2 ** np.ceil(np.log2(np.maximum(words.lengths, _MIN_STRIDE))).astype(
            np.int64
        )
        return cls(
            items["item_id"].to_pylist(), words, question_lengths, strides, index, rules
        )

    def leaks(self, texts: pa.Array) -> list[tuple]:
        """Return the text index, item id and best passage's offset and metrics for each text and leaked item."""
        words, best_matches = hash_word_tokens(texts), {}
        for row, start, item, score in sorted(self._retrieve(words)):
            question_overlap, answer_overlap, combined_overlap = self._overlaps(
                item, words[row][start : start + 2 * self.strides[item]]
            )
            overlap_sum = question_overlap + (answer_overlap or 0)
            if (
                self._is_leak(question_overlap, answer_overlap, combined_overlap)
                and overlap_sum > best_matches.get((row, item), [0])[0]
            ):
                best_matches[row, item] = overlap_sum, (
                    row,
                    self.ids[item],
                    start,
                    score,
                    question_overlap,
                    answer_overlap,
                )
        return [leak for _, leak in best_matches.values()]

    def _retrieve(self, words: Ragged) -> Iterator[tuple[int, int, int, float]]:
        """Query the index with every passage and yield (text index, word offset, item index, score) per hit.

        Passages are sliding windows that overlap by half. Each item is matched using a stride at least as
        long as the item, so any copy of it falls entirely within one passage.
        """
        positions, terms = self.index.terms.find(
            hash_sliding_windows(words.values, _TERM_WORDS)
        )
        rows = words.keep(positions).rows
        in_bounds = positions + _TERM_WORDS <= words.offsets[rows + 1]
        rows, word_offsets, terms = (
            rows[in_bounds],
            (positions - words.offsets[rows])[in_bounds],
            np.tile(terms[in_bounds], 2),
        )
        for stride in np.unique(self.strides).tolist():
            passage_offsets, stride_indices = (
                lengths_to_offsets(words.lengths // stride + 1),
                word_offsets // stride,
            )
            passages = np.concatenate(
                [
                    passage_offsets[rows] + indices
                    for indices in (stride_indices, np.maximum(stride_indices - 1, 0))
                ]
            )
            for passage, item, score in self.index.search(
                passages, terms, self.rules.min_score
            ):
                if self.strides[item] == stride:
                    row = int(np.searchsorted(passage_offsets, passage, "right")) - 1
                    yield row, int(passage - passage_offsets[row]) * stride, item, score

    def _overlaps(
        self, item: int, passage: np.ndarray
    ) -> tuple[float, float | None, float]:
        words = self.words[item]
        question_length = int(self.question_lengths[item])
        question_overlap = _compute_ngram_overlap(words[:question_length], passage)
        answer_overlap = _compute_ngram_overlap(words[question_length:], passage)
        return (
            question_overlap,
            answer_overlap,
            (
                question_overlap * question_length
                + (answer_overlap or 0) * (len(words) - question_length)
            )
            / len(words),
        )

    def _is_leak(
        self,
        question_overlap: float,
        answer_overlap: float | None,
        combined_overlap: float,
    ) -> bool:
        threshold = self.rules.min_overlap
        return max(question_overlap, combined_overlap) >= threshold and (
            not self.rules.require_answer
            or answer_overlap is None
            or answer_overlap >= threshold
        )


def _compute_ngram_overlap(target: np.ndarray, passage: np.ndarray) -> float | None:
    """Return the fraction of the target's word trigrams found in the passage. Shorter targets must match in full."""
    if not len(target):
        return None
    ngram_size = min(_OVERLAP_WORDS, len(target))
    target_ngrams = set(hash_sliding_windows(target, ngram_size).tolist())
    return len(
        target_ngrams.intersection(hash_sliding_windows(passage, ngram_size).tolist())
    ) / len(target_ngrams)


def build_continuation_items(benchmark: DataFrame) -> DataFrame:
    """Split each benchmark `text` into a question and an answer, using the last quarter of the words as the answer."""
    words = F.regexp_extract_all(sanitize_text(), F.lit(r"\S+"), 0)
    question_length = F.size(words) - F.floor(F.size(words) / 4).cast("int")
    return benchmark.select(
        "item_id",
        F.array_join(F.slice(words, 1, question_length), " ").alias("question"),
        F.array_join(F.slice(words, question_length + 1, F.size(words)), " ").alias(
            "answer"
        ),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    index_terms: int = 1 << 20,
) -> DataFrame:
    """Return one row per document row and leaked item. `items` must have `item_id`, `question` and `answer`.

    The output columns are the `document` key, `item_id`, the passage's `first_word`, its normalized BM25 `score`,
    `question_overlap` and `answer_overlap` (null for an item without an answer). Case, punctuation
    and whitespace are ignored. Null or empty texts and questions never match.

    The index is split into shards of about `index_terms` bigrams, all scored with statistics from the full
    item set. Each shard is broadcast in turn and requires one scan of the documents.
    """
    prepared_items = _prepared(items, rules)
    num_items, num_terms = prepared_items.select(
        F.count("*"), F.zeroifnull(F.sum(F.size("terms")))
    ).first()
    num_shards = math.ceil(num_terms / index_terms)
    doc_freqs = (
        prepared_items.select(F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term")
        .count()
    )
    keyed_docs = select_texts(docs).select(build_document_key(), "text")
    leaks = create_empty_df(docs.sparkSession, StructType.fromDDL(_LEAK_SCHEMA))
    for shard in range(num_shards):
        shard_items = prepared_items.filter(
            F.pmod(F.xxhash64("item_id", "words"), F.lit(num_shards)) == shard
        )
        shard_doc_freqs = doc_freqs.join(
            shard_items.select(F.explode("terms").alias("term")).distinct(),
            "term",
            "semi",
        ).toArrow()
        hash_order = np.argsort(shard_doc_freqs["term"].to_numpy().view(np.uint64))
        stats = CollectionStats(
            num_items,
            num_terms / num_items,
            shard_doc_freqs["count"].to_numpy()[hash_order],
        )
        leaks = leaks.union(
            _search_leaks(
                keyed_docs, IndexedItems.of(shard_items.toArrow(), stats, rules)
            )
        )
    return leaks


def _prepared(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Tokenize items into `words`, `terms` and `question_length`, dropping duplicates and short questions."""

    def tokenize_items(questions: pa.Array, answers: pa.Array):
        words = hash_word_tokens(
            pc.binary_join_element_wise(
                questions, answers, pa.scalar(" ", questions.type)
            )
        )
        return [
            words.to_signed_lists(),
            hash_ngrams(words, _TERM_WORDS).to_signed_lists(),
            hash_word_tokens(questions).lengths,
        ]

    tokenize_udf = chunked_udf(
        tokenize_items,
        "struct<words: array<long>, terms: array<long>, question_length: long>",
    )
    tokenized_items = items.select(
        "item_id",
        tokenize_udf(sanitize_text("question"), sanitize_text("answer")).alias("item"),
    )
    has_min_length = F.col("question_length") >= max(rules.min_words, _TERM_WORDS)
    return stored(
        tokenized_items.select(F.col("item_id").cast("long"), "item.*").distinct()
    ).filter(has_min_length)


def _search_leaks(keyed_docs: DataFrame, items: IndexedItems) -> DataFrame:
    broadcast_items = keyed_docs.sparkSession.sparkContext.broadcast(items)

    def search_chunk(chunk: pa.RecordBatch):
        rows, *columns = (
            list(zip(*broadcast_items.value.leaks(chunk["text"]))) or [()] * 6
        )
        return [chunk["document"].take(np.array(rows, np.int64)), *columns]

    leaks = stored(map_chunks(keyed_docs, search_chunk, _LEAK_SCHEMA, sized_by="text"))
    broadcast_items.destroy()
    return leaks


def build_contamination_report(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per contaminated `doc_id`, with its leaked `item_ids` and the maximum of each metric."""
    max_metrics = [
        F.max(name).alias(name)
        for name in ("score", "question_overlap", "answer_overlap")
    ]
    return (
        find_leaks(docs, items, rules)
        .groupBy(F.col("document.doc_id").alias("doc_id"))
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), *max_metrics)
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop documents that leak any benchmark item."""
    return (
        key_by_document(docs)
        .join(find_leaks(docs, items, rules).select("document"), "document", "anti")
        .select("row.*")
    )
