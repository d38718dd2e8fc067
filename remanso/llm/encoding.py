"""Encode text as token ids using a `tokenizers` (.json) or `sentencepiece` (.model) file.

A tokenizer that pre-tokenizes into words before merging bytes encodes each word independently of its
context. For these tokenizers, texts are split at guaranteed pre-tokenization boundaries, and each worker
calls the library only for words missing from its cache. The ids are identical to the library's.
"""

import codecs
import hashlib
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from importlib.metadata import version

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from remanso.llm.ragged import Ragged, concat_ranges
from remanso.llm.words import view_uint64_windows, mask_to_first_bytes, mix64

EOS_TOKEN_ID = 1

# Tokenizer pipeline steps whose output is unaffected by splitting the text at word boundaries.
_LOWERCASE = {"type": "Lowercase"}
_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORDWISE_NORMALIZERS = ({"type": "NFC"}, _COLLAPSE_SPACE)
_SPLIT_KEEPING_SPACES = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_SPLIT_DROPPING_SPACES = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
# These steps never split a word of Latin-1 letters; at most they lowercase it and strip its leading space.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Byte-level models map printable bytes to their Latin-1 characters and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. `directory` defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _steps(stage: dict | None, sequence_key: str) -> list[dict]:
    steps = [] if stage is None else stage.get(sequence_key, [stage])
    return [
        {name: value for name, value in step.items() if name != "trim_offsets"}
        for step in steps
    ]


@dataclass
class TokenEncoder:
    """An encoder backed by a serialized tokenizer. Broadcast it so workers reuse their word cache across tasks."""

    content: bytes
    library: str
    wordwise: bool = False
    ignores_case: bool = False
    ignores_spacing: bool = False
    drops_spaces: bool = False
    special_strings: tuple[str, ...] = ()

    @classmethod
    def read(cls, path: str) -> "TokenEncoder":
        """Load a tokenizer file on the driver. Executors do not need a copy of the file."""
        with open(path, "rb") as file:
            content = file.read()
        if path.endswith(".model"):
            return cls(content, "sentencepiece")
        config = json.loads(content)
        normalizers = _steps(config["normalizer"], "normalizers")
        added_tokens = config["added_tokens"]
        pre_tokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
        lowercases = normalizers[-1:] == [_LOWERCASE]
        wordwise = (
            all(
                step in _WORDWISE_NORMALIZERS
                for step in normalizers[: -1 if lowercases else None]
            )
            and pre_tokenizers in (_SPLIT_KEEPING_SPACES, _SPLIT_DROPPING_SPACES)
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and not any(
                token["content"].isalpha() or re.search(r"\s|\w[!-/]", token["content"])
                for token in added_tokens
            )
            and not config["model"].get("dropout")
        )
        return cls(
            content,
            "tokenizers",
            wordwise,
            ignores_case=wordwise and lowercases,
            ignores_spacing=wordwise and _COLLAPSE_SPACE in normalizers,
            drops_spaces=pre_tokenizers == _SPLIT_DROPPING_SPACES,
            special_strings=tuple(token["content"] for token in added_tokens),
        )

    @property
    def digest(self) -> str:
        """A SHA-256 hash that changes whenever the tokenizer file or library version changes."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)} ".encode() + self.content
        ).hexdigest()

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """Encode each text without adding special tokens, truncating or padding. Append `end_id` if given."""
        if self.wordwise:
            ids = self._word_cache.encode(Ragged.of_bytes(texts))
        else:
            ids = Ragged.of_lists(
                pa.array(
                    map(self._encode_whole, texts.to_pylist()),
                    pa.large_list(pa.int32()),
                )
            )
        if end_id is None:
            return ids
        return Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )

    def encode_words(self, words: pa.Array) -> Ragged:
        """Encode pre-split words. Plain Latin-1 words go directly to the model, at a third of the cost."""
        words = words.cast(pa.large_string())
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        other_words = words.filter(~is_plain).to_pylist()
        encoding = self._tokenizer.encode(
            other_words, is_pretokenized=True, add_special_tokens=False
        )
        other_ids = Ragged.of_rows(
            np.array(encoding.ids, np.int32),
            np.array(encoding.word_ids, np.int64),
            len(other_words),
        )
        return Ragged.interleave(
            is_plain, self._encode_plain(words.filter(is_plain)), other_ids
        )

    def _encode_plain(self, words: pa.Array) -> Ragged:
        words = pc.utf8_lower(words) if self.ignores_case else words
        word_bytes = Ragged.of_bytes(
            pc.ascii_ltrim(words, " ") if self.drops_spaces else words
        )
        byte_level_text, _ = codecs.charmap_decode(
            np.insert(word_bytes.values, word_bytes.offsets[1:], ord("|")),
            None,
            _BYTE_ALPHABET,
        )
        ids, offsets = [], [0]
        for tokens in map(
            self._tokenizer.model.tokenize, byte_level_text.split("|")[:-1]
        ):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return Ragged(np.array(ids, np.int32), np.array(offsets))

    def _encode_whole(self, text: str) -> list[int]:
        if self.library == "sentencepiece":
            return self._tokenizer.encode(text)
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer | SentencePieceProcessor:
        if self.library == "sentencepiece":
            return SentencePieceProcessor(model_proto=self.content)
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_cache(self) -> "WordCache":
        return WordCache(self.encode_words)


def _find_word_offsets(texts: Ragged) -> np.ndarray:
    """Find split offsets: at the start of whitespace, after a single newline, and between a letter and `[!-/]`."""
    data = np.concatenate([np.zeros(3, np.uint8), texts.values, np.zeros(1, np.uint8)])
    current = data[3:]
    prev1 = data[2:-1]
    prev2 = data[1:-2]
    prev3 = data[:-3]
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # Characters with the UTF-8 lead byte C3 are letters, except for × and ÷.
    after_letter = is_letter[2:-1] | ((prev2 == 0xC3) & ((prev1 | 0x20) != 0xB7))
    # Non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    after_word = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    is_line_end = after_word & (current == ord("\n"))
    is_boundary = (
        is_line_end
        | (after_word & (current == ord(" ")))
        | (after_letter & (current >= ord("!")) & (current <= ord("/")))
    )
    is_boundary[1:] |= is_line_end[:-1] & is_letter[4:]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """A fixed-size, direct-mapped cache of token ids for recent words (about 100 MB when full).

    Each slot stores the word itself as its key, so a hash collision never causes a false hit.
    """

    _KEY_BLOCKS = 3
    _LONGEST_WORD = 8 * _KEY_BLOCKS - 1

    def __init__(
        self, encode_words: Callable[[pa.Array], Ragged], slots: int = 2_000_000
    ):
        self._encode_words = encode_words
        self._keys = np.zeros((slots, self._KEY_BLOCKS), np.uint64)
        self._places = np.zeros((slots, 2), np.int32)
        self._pool = np.zeros(4 * slots, np.int32)
        self._used = 0

    def encode(self, texts: Ragged) -> Ragged:
        offsets = _find_word_offsets(texts)
        words = Ragged(texts.values, offsets).to_binaries().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices.to_numpy())
        return Ragged(ids.values, ids.offsets[np.searchsorted(offsets, texts.offsets)])

    def _ids_of(self, distinct_words: pa.Array) -> Ragged:
        words = Ragged.of_bytes(distinct_words)
        keys, slots = self._locate(words)
        is_cacheable = words.lengths <= self._LONGEST_WORD
        is_hit = is_cacheable & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        starts, counts = self._places.take(slots[hits], axis=0).T
        cached_ids = Ragged.of_lengths(
            self._pool[concat_ranges(starts, counts)], counts
        )
        new_ids = self._encode_words(distinct_words.take(misses))
        cacheable_indices = np.flatnonzero(is_cacheable[misses])
        self._remember(
            keys[misses[cacheable_indices]],
            slots[misses[cacheable_indices]],
            new_ids.take(cacheable_indices),
        )
        return Ragged.interleave(is_hit, cached_ids, new_ids)

    def _locate(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache key and slot. A key holds the word's bytes, with its length in the last byte."""
        block_offsets = 8 * np.arange(self._KEY_BLOCKS)
        positions = np.minimum(
            words.offsets[:-1, None] + block_offsets, len(words.values)
        )
        keys = mask_to_first_bytes(
            view_uint64_windows(words.values)[positions],
            words.lengths[:, None] - block_offsets,
        )
        keys[:, -1] |= words.lengths.astype(np.uint64) << 56
        hashes = np.zeros(len(words), np.uint64)
        for block in keys.T:
            hashes = mix64(hashes + block)
        return keys, (hashes % len(self._keys)).astype(np.int64)

    def _remember(self, keys: np.ndarray, slots: np.ndarray, ids: Ragged) -> None:
        end = self._used + len(ids.values)
        if end > len(self._pool):
            self._keys[:], self._used = 0, 0
            return
        slots, first_indices = np.unique(slots, return_index=True)
        self._pool[self._used : end] = ids.values
        self._keys[slots] = keys[first_indices]
        self._places[slots] = np.column_stack(
            [self._used + ids.offsets[first_indices], ids.lengths[first_indices]]
        )
        self._used = end
