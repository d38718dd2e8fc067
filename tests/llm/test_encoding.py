import json
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from remanso.llm.encoding import TokenEncoder, WordCache, resolve_tokenizer_path
from remanso.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from remanso.llm.ragged import Ragged
from tests.llm.support import get_reference_token_ids, generate_text

FRAGMENTS = [
    *" \n\t\r.,'!#/-|<aZs1éÉíà×÷ΣİßÞ日🙂\x00\x1c\x85\xa0\u0301\u0323\u1680\u180e\u2003\u2028\u3000\ufeff",
    *[
        "  ",
        "'s",
        "'re",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "word",
        "a" * 22,
        "b" * 30,
    ],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
    | st.text(max_size=30),
    max_size=6,
)


@cache
def encoder(name):
    return TokenEncoder.read(resolve_tokenizer_path(name))


def encode_texts(encoder, texts, **options):
    return (
        encoder.encode(pa.array(texts, pa.string()), **options).to_lists().to_pylist()
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=400, deadline=None)
@given(texts=TEXTS)
def test_wordwise_encoding_matches_reference_tokenizer(name, texts):
    assert encoder(name).wordwise
    assert encode_texts(encoder(name), texts, end_id=1) == [
        [*get_reference_token_ids(name, text), 1] for text in texts
    ]


def test_cache_overflow_does_not_change_token_ids():
    small_cache = WordCache(encoder(BYTE_TOKENIZER).encode_words, slots=50)
    for seed in range(60):
        text = generate_text(seed, 5 + 3 * seed, vocabulary=90)
        assert small_cache.encode(
            Ragged.of_bytes(pa.array([text]))
        ).values.tolist() == get_reference_token_ids(BYTE_TOKENIZER, text)


def test_encodes_sliced_arrow_array():
    texts = pa.array(["first one", "second", "third one", "last"])[1:3]
    expected = [
        get_reference_token_ids(BYTE_TOKENIZER, text)
        for text in ("second", "third one")
    ]
    assert encoder(BYTE_TOKENIZER).encode(texts).to_lists().to_pylist() == expected


def test_falls_back_to_full_text_encoding_when_word_splitting_is_unsafe(tmp_path):
    config = json.loads(encoder(BYTE_TOKENIZER).content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    text = "one,two.\nthree"
    assert encode_texts(TokenEncoder.read(str(path)), [text]) == [
        Tokenizer.from_file(str(path)).encode(text).ids
    ]


def test_supports_sentencepiece_models():
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    texts = ["", "Some  text, 日本語"]
    assert encode_texts(TokenEncoder.read(path), texts) == SentencePieceProcessor(
        model_file=path
    ).encode(texts)
