"""Vectorised tokenisation and 64-bit hashing of words and word n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from remanso.llm.ragged import Ragged, concat_ranges

# The constants of the SplitMix64 generator: its increment and the two multipliers of its finaliser.
_GOLDEN, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_IS_WORD_BYTE = np.array([chr(code).isalnum() or code > 127 for code in range(256)])
# UTF-8 prefixes of Latin-1 symbols, general punctuation and CJK punctuation, with the character length in bytes.
_PUNCTUATION_PREFIXES = (
    (b"\xc2", 2),
    (b"\xe2\x80", 3),
    (b"\xe2\x81", 3),
    (b"\xe3\x80", 3),
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values = (values ^ (values >> 27)) * _SECOND_FACTOR
    return values ^ (values >> 31)


def view_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return a strided view whose item `i` is the eight bytes at offset `i`, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mask_to_first_bytes(blocks: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    """Zero all but the first `byte_counts` bytes of each eight-byte block."""
    return blocks & _LOW_BYTE_MASKS[np.clip(byte_counts, 0, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span."""
    blocks = view_uint64_windows(data)
    hashes = (
        mix64(mask_to_first_bytes(blocks[starts], lengths))
        + lengths.astype(np.uint64) * _GOLDEN
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_spans] - 1) // 8
    tail_offsets = 8 * concat_ranges(1, tail_block_counts)
    tail_blocks = mask_to_first_bytes(
        blocks[np.repeat(starts[long_spans], tail_block_counts) + tail_offsets],
        np.repeat(lengths[long_spans], tail_block_counts) - tail_offsets,
    )
    hashes[long_spans] += Ragged.of_lengths(
        mix64(mix64(tail_blocks) + tail_offsets.astype(np.uint64) * _GOLDEN),
        tail_block_counts,
    ).sums()
    return mix64(hashes)


def _hash_runs(texts: Ragged, token_mask: np.ndarray) -> Ragged:
    """Hash each contiguous run of bytes selected by `token_mask`, splitting runs at text boundaries."""
    is_continuation = np.zeros(len(token_mask) + 1, bool)
    is_continuation[1:-1] = token_mask[1:] & token_mask[:-1]
    is_continuation[texts.offsets] = False
    starts = np.flatnonzero(token_mask & ~is_continuation[:-1])
    inclusive_ends = np.flatnonzero(token_mask & ~is_continuation[1:])
    return Ragged(
        hash_spans(texts.values, starts, inclusive_ends - starts + 1),
        np.searchsorted(starts, texts.offsets),
    )


def hash_whitespace_tokens(texts: pa.Array) -> Ragged:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each token."""
    lowercased = Ragged.of_bytes(pc.ascii_lower(texts))
    data = lowercased.values
    return _hash_runs(lowercased, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def hash_word_tokens(texts: pa.Array) -> Ragged:
    """Lowercase the texts, split on whitespace and punctuation, and hash each word."""
    lowercased = Ragged.of_bytes(pc.utf8_lower(texts))
    data = lowercased.values
    token_mask = _IS_WORD_BYTE.take(data)
    for prefix, length in _PUNCTUATION_PREFIXES:
        matches = np.flatnonzero(data == prefix[0])
        matches = matches[data[matches + len(prefix) - 1] == prefix[-1]]
        token_mask[matches[:, None] + np.arange(length)] = False
    return _hash_runs(lowercased, token_mask)


def hash_sliding_windows(words: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of `window_size` consecutive words."""
    num_windows = max(len(words) - window_size + 1, 0)
    hashes = words[:num_windows].copy()
    for position in range(1, window_size):
        hashes *= _GOLDEN
        hashes += words[position : position + num_windows]
    return mix64(hashes)


def hash_ngrams(words: Ragged, ngram_size: int) -> Ragged:
    """Hash each text's n-grams in order. A non-empty text with fewer than `ngram_size` words yields one n-gram."""
    ngram_counts = np.maximum(
        words.lengths - ngram_size + 1, np.minimum(words.lengths, 1)
    )
    padded = np.zeros(len(words.values) + len(words) * (ngram_size - 1), np.uint64)
    starts = words.offsets[:-1] + np.arange(len(words)) * (ngram_size - 1)
    padded[concat_ranges(starts, words.lengths)] = words.values
    return Ragged.of_lengths(
        hash_sliding_windows(padded, ngram_size)[concat_ranges(starts, ngram_counts)],
        ngram_counts,
    )


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes, with a lookup table on their leading bits that quickly rejects most unknown hashes."""

    hashes: np.ndarray
    leads: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray | list[int]) -> "Vocabulary":
        hashes = np.unique(np.asarray(hashes, np.uint64))
        vocabulary = cls(hashes, np.zeros(16 << len(hashes).bit_length(), bool))
        vocabulary.leads[vocabulary._lead(hashes)] = True
        return vocabulary

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and vocabulary indices of the hashes found in the vocabulary."""
        positions = np.flatnonzero(self.leads.take(self._lead(hashes)))
        vocab_indices = np.searchsorted(self.hashes[:-1], hashes[positions])
        is_match = self.hashes[vocab_indices] == hashes[positions]
        return positions[is_match], vocab_indices[is_match]

    def _lead(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (65 - len(self.leads).bit_length())).view(np.int64)
