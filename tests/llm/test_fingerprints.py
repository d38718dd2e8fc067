import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from remanso.llm.fingerprints import (
    MIN_VOTES,
    NUM_ENTROPY_LEVELS,
    WINDOW_BYTES,
    Rarity,
    compare_digests,
    compute_digests,
    compute_entropy_levels,
    select_feature_offsets,
    fingerprint_documents,
    compute_digest_similarity,
)
from remanso.llm.ragged import Ragged
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import assert_rows

SHUFFLED_RARITY = Rarity(
    tuple(np.random.default_rng(0).permutation(NUM_ENTROPY_LEVELS).tolist())
)


def digests_of(texts, rarity=SHUFFLED_RARITY):
    return (
        compute_digests(pa.array(texts, pa.string()), rarity).to_binaries().to_pylist()
    )


@settings(max_examples=100, deadline=None)
@given(st.text("abcde é", min_size=WINDOW_BYTES, max_size=200))
def test_entropy_levels_and_features_match_brute_force(text):
    data = text.encode()
    text_bytes = Ragged.of_bytes(pa.array([text]))
    levels = compute_entropy_levels(text_bytes)[: len(data) - WINDOW_BYTES + 1]
    for start, level in enumerate(levels):
        probs = [
            count / WINDOW_BYTES
            for count in Counter(data[start : start + WINDOW_BYTES]).values()
        ]
        assert (
            abs(
                level
                + 1000 * sum(prob * math.log(prob, WINDOW_BYTES) for prob in probs)
            )
            <= 0.51
        )
    windows = (
        range(max(start, 0), min(start + WINDOW_BYTES, len(levels)))
        for start in range(1 - WINDOW_BYTES, len(levels))
    )
    votes = Counter(
        min(window, key=lambda start: SHUFFLED_RARITY.ranks[levels[start]])
        for window in windows
    )
    expected_offsets = sorted(
        start for start, count in votes.items() if count >= MIN_VOTES
    )
    assert (
        select_feature_offsets(text_bytes, SHUFFLED_RARITY).tolist() == expected_offsets
    )


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("abcde é", max_size=120), min_size=1, max_size=5))
def test_digest_is_independent_of_other_texts_in_batch(texts):
    assert digests_of(texts) == [digests_of([text])[0] for text in texts]


@pytest.mark.parametrize("words", [200, 20_000])
def test_similarity_approximates_text_overlap(spark, words):
    rarity = Rarity.measure(corpus(spark, [generate_text(0, 5000)]))
    text = generate_text(1, words, 10**6)
    unrelated_text = generate_text(2, words, 10**6)
    half = len(text) // 2
    reference, *candidates = digests_of(
        [
            text,
            text,
            "moved " + text,
            unrelated_text[:half] + text[:half],
            unrelated_text,
        ],
        rarity,
    )
    assert [
        compare_digests(reference, digest) for digest in candidates
    ] == pytest.approx([1, 1, 0.5, 0], abs=0.13)
    assert [
        compare_digests(digest, reference) for digest in candidates
    ] == pytest.approx([compare_digests(reference, d) for d in candidates])


def test_rarer_entropy_levels_rank_before_common_ones(spark):
    rarity = Rarity.measure(corpus(spark, ["abcd" * 100, "abcdefgh" * 10]))
    assert rarity.ranks[1000] < rarity.ranks[600] < rarity.ranks[400] < rarity.ranks[0]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_fingerprints_match_iff_texts_match(spark, rows):
    fingerprints_df = fingerprint_documents(make_edge_case_corpus(spark, rows))
    assert fingerprints_df.select("fingerprint").distinct().count() == len(
        {row[1] or "" for row in rows}
    )
    similarity_df = fingerprints_df.select(
        [
            compute_digest_similarity(other, "fingerprint")
            for other in ("fingerprint", F.lit(None).cast("binary"))
        ]
    )
    assert_rows(similarity_df.toDF("same", "missing"), [(1.0, 0.0)] * len(rows))
