"""Similarity digests built from a text's statistically improbable byte windows.

Each 32-byte window is assigned an entropy level, and levels are ranked by their rarity in a corpus.
Each run of 32 consecutive windows votes for its rarest, and windows with enough votes become features.
Features are hashed into a chain of Bloom filters, 160 per filter, so a digest is about 6% of a long text
(Roussev, "Data Fingerprinting with Similarity Digests", 2010). Voting is local, so a passage yields the
same features regardless of its position.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remanso.llm.corpus import select_texts, sanitize_text
from remanso.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    find_run_starts,
    concat_ranges,
)
from remanso.llm.tasks import chunked_udf, map_chunks
from remanso.llm.words import hash_spans

WINDOW_BYTES = 32
MIN_VOTES = 8
NUM_ENTROPY_LEVELS = 1001
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Windows at or below this level are runs of one or two byte values: rare, but not distinctive.
_LOW_ENTROPY_THRESHOLD = 200
_PAD_BYTE = 0xFF
_SIGNIFICANT_DEVIATIONS = 3.5
# count * log2(count) in fixed point, so that cumulative sums are exact.
_ENTROPY_TERM_BY_COUNT = np.array(
    [round(count * np.log2(count or 1) * 2**16) for count in range(WINDOW_BYTES + 1)],
    np.int32,
)


@dataclass(frozen=True)
class Rarity:
    """The rank of each entropy level, 0 for the rarest. Only digests built with the same ranks are comparable."""

    ranks: tuple[int, ...]

    @classmethod
    def measure(cls, docs: DataFrame) -> "Rarity":
        """Rank entropy levels by their frequency across all windows in the corpus."""

        def compute_histogram(chunk: pa.RecordBatch):
            counts = np.bincount(
                compute_entropy_levels(_pad_to_window(chunk["text"])),
                minlength=NUM_ENTROPY_LEVELS,
            )[:NUM_ENTROPY_LEVELS]
            return [np.flatnonzero(counts), counts[counts > 0]]

        partial_counts = map_chunks(
            select_texts(docs).select("text"),
            compute_histogram,
            "level int, windows long",
            sized_by="text",
        )
        counts = dict(partial_counts.groupBy("level").agg(F.sum("windows")).collect())
        sorted_levels = sorted(
            range(NUM_ENTROPY_LEVELS),
            key=lambda level: (
                level <= _LOW_ENTROPY_THRESHOLD,
                counts.get(level, 0),
                level,
            ),
        )
        return cls(tuple(np.argsort(sorted_levels).tolist()))


def fingerprint(text: Column | str, rarity: Rarity) -> Column:
    """Compute a text's binary digest. A text under 32 bytes, including null or empty, forms a single feature."""
    return chunked_udf(
        lambda chunk: compute_digests(chunk, rarity).to_binaries(), "binary"
    )(sanitize_text(text))


def compute_digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute the chance-corrected overlap of two digests: 1 for equal texts, about 0 if unrelated or null."""

    def compare_chunk(left_digests: pa.Array, right_digests: pa.Array) -> list[float]:
        return [
            compare_digests(*pair)
            for pair in zip(left_digests.to_pylist(), right_digests.to_pylist())
        ]

    return chunked_udf(compare_chunk, "double")(left, right)


def fingerprint_documents(docs: DataFrame, rarity: Rarity | None = None) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`. If `rarity` is omitted, it is measured from `docs`."""
    return select_texts(docs).select(
        "doc_id",
        fingerprint("text", rarity or Rarity.measure(docs)).alias("fingerprint"),
    )


def compute_entropy_levels(texts: Ragged) -> np.ndarray:
    """Return the entropy (0 to 1000) of the window at each byte, or `NUM_ENTROPY_LEVELS` if it overruns its text."""
    data = texts.values
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_match = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_match
        matches_after[:-distance] += is_match
    # An incoming byte increments its count from `matches_before`; an outgoing byte decrements its count to `matches_after`.
    term_increments = np.diff(_ENTROPY_TERM_BY_COUNT)
    deltas = term_increments.take(matches_before)
    deltas[WINDOW_BYTES:] -= term_increments.take(matches_after[:-WINDOW_BYTES])
    term_sums = np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :]
    levels = np.empty(len(data), np.int16)
    levels[: len(term_sums)] = np.rint(
        (NUM_ENTROPY_LEVELS - 1) * (1 - term_sums / _ENTROPY_TERM_BY_COUNT[-1])
    )
    levels[(texts.offsets[1:, None] - np.arange(1, WINDOW_BYTES)).ravel()] = (
        NUM_ENTROPY_LEVELS
    )
    return levels


def select_feature_offsets(texts: Ragged, rarity: Rarity) -> np.ndarray:
    """Return the offsets of windows that are the rarest (leftmost on ties) in at least `MIN_VOTES` runs of windows."""
    ranks = np.array([*rarity.ranks, NUM_ENTROPY_LEVELS], np.int64) << 32
    rank_keys = ranks.take(
        np.pad(
            compute_entropy_levels(texts),
            (WINDOW_BYTES - 1, 0),
            constant_values=NUM_ENTROPY_LEVELS,
        )
    )
    rank_keys += np.arange(len(rank_keys))
    for power in range(WINDOW_BYTES.bit_length() - 1):
        rank_keys = np.minimum(rank_keys[: -(1 << power)], rank_keys[1 << power :])
    run_starts = find_run_starts(rank_keys)
    selected_keys = rank_keys[
        run_starts[np.diff(run_starts, append=len(rank_keys)) >= MIN_VOTES]
    ]
    return (selected_keys & 0xFFFFFFFF) - (WINDOW_BYTES - 1)


def compute_digests(texts: pa.Array, rarity: Rarity) -> Ragged:
    """Return each text's Bloom filter chain as bytes. Features are deduplicated within each text."""
    padded = _pad_to_window(texts)
    starts = select_feature_offsets(padded, rarity)
    hashes = hash_spans(padded.values, starts, np.full(len(starts), WINDOW_BYTES))
    features = Ragged(hashes, np.searchsorted(starts, padded.offsets))
    features = features.keep(
        np.sort(np.unique(hashes + features.rows.view(np.uint64), return_index=True)[1])
    )
    chain_offsets = lengths_to_offsets(-(-features.lengths // FEATURES_PER_FILTER))
    filter_indices = (
        chain_offsets[features.rows]
        + concat_ranges(0, features.lengths) // FEATURES_PER_FILTER
    )
    bits = np.zeros((chain_offsets[-1], FILTER_BITS), bool)
    for hash_index in range(BITS_PER_FEATURE):
        bits[
            filter_indices, features.values // FILTER_BITS**hash_index % FILTER_BITS
        ] = True
    return Ragged(np.packbits(bits), chain_offsets * (FILTER_BITS // 8))


def compare_digests(left: bytes | None, right: bytes | None) -> float:
    """Compute the fraction of each digest's set bits found in the other, and return the smaller.

    Each pair of filters contributes its overlap in excess of that expected from random filters with the same
    fill ratios, and only if it is statistically significant. Contributions are summed because a passage may
    span two filters in the other chain.
    """
    if not left or not right:
        return 0.0
    if left == right:
        return 1.0
    left_filters, right_filters = (
        np.frombuffer(digest, np.uint64).reshape(-1, FILTER_BITS // 64)
        for digest in (left, right)
    )
    left_bit_counts, right_bit_counts = (
        np.bitwise_count(chain).sum(axis=1, dtype=float)
        for chain in (left_filters, right_filters)
    )
    right_fill = right_bit_counts / FILTER_BITS
    left_matched = 0.0
    right_matched = np.zeros(len(right_filters))
    for left_filter, bit_count in zip(left_filters, left_bit_counts):
        left_fill = bit_count / FILTER_BITS
        overlap = np.bitwise_count(left_filter & right_filters).sum(axis=1)
        excess = overlap - bit_count * right_fill
        std_dev = np.sqrt(bit_count * (1 - left_fill) * right_fill * (1 - right_fill))
        is_significant = (excess > _SIGNIFICANT_DEVIATIONS * std_dev) & (
            overlap >= BITS_PER_FEATURE
        )
        corrected_overlap = (
            is_significant * excess / (1 - np.maximum(left_fill, right_fill))
        )
        left_matched += min(corrected_overlap.sum(), bit_count)
        right_matched += corrected_overlap
    return float(
        min(
            left_matched / left_bit_counts.sum(),
            np.minimum(right_matched, right_bit_counts).sum() / right_bit_counts.sum(),
        )
    )


def _pad_to_window(texts: pa.Array) -> Ragged:
    """Return each text's bytes, right-padded to at least one window."""
    data = Ragged.of_bytes(texts)
    pad_lengths = np.maximum(WINDOW_BYTES - data.lengths, 0)
    padded = np.insert(data.values, np.repeat(data.offsets[1:], pad_lengths), _PAD_BYTE)
    return Ragged.of_lengths(padded, data.lengths + pad_lengths)
