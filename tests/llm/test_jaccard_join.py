import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from remanso.llm import components, signature_forest
from remanso.llm.jaccard_join import (
    drop_near_duplicates,
    find_jaccard_components,
    jaccard_links,
)
from remanso.llm.queries import near_duplicate_groups, read_table
from remanso.llm.ragged import Ragged
from remanso.llm.shingles import build_shingle_sets
from remanso.llm.signature_tree import Level, find_similar_pairs
from remanso.llm.words import Vocabulary, mix64
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import assert_rows, make_df


def shingles(text, size=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def meets_jaccard_threshold(left, right, percent):
    return bool(left and right) and 100 * len(left & right) >= percent * (
        len(left) + len(right) - len(left & right)
    )


def cluster_brute_force(rows, size=5, percent=80):
    doc_ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], size) for row in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], percent
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    min_id_by_label = {}
    for doc_id, label in sorted(
        pair for pair in zip(doc_ids, labels) if pair[0] is not None
    ):
        min_id_by_label.setdefault(label, doc_id)
    return [
        (doc_id, len(shingle_set), min_id_by_label.get(label))
        for doc_id, shingle_set, label in zip(doc_ids, shingle_sets, labels)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"new{rng.randrange(4)}"
        ] * rng.randrange(2)
    return " ".join(words)


def generate_near_duplicate_groups(seed, group_sizes):
    """Generate groups of edited copies above and below the Jaccard threshold, with transitive matches and shared boilerplate."""
    rng, texts = random.Random(seed), []
    for group_id, size in enumerate(group_sizes):
        members = [
            generate_text((seed + 1) * 1000 + group_id, rng.randrange(6, 120))
            + " "
            + generate_text(0, 30) * (group_id % 2)
        ]
        while len(members) < size:
            members.append(
                apply_random_edits(rng.choice(members), rng.randrange(4), rng)
            )
        texts += members
    rng.shuffle(texts)
    return texts


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("aAbÉé \t\n\x0b\x1c\x00\xa0", max_size=40), max_size=5))
def test_hashes_match_iff_shingles_match(texts):
    hash_sets = build_shingle_sets(pa.array(texts, pa.string()), 3)
    for i in range(len(texts)):
        for j in range(len(texts)):
            expected = shingles(texts[i], 3) & shingles(texts[j], 3)
            assert len(
                np.intersect1d(hash_sets[i], hash_sets[j], assume_unique=True)
            ) == len(expected)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.sets(st.integers(1, 9), min_size=1), min_size=2, max_size=150),
    st.integers(1, 100),
)
def test_dual_tree_traversal_matches_brute_force(shingle_sets, percent):
    def build_leaves(batch, first_id):
        hashes = mix64(
            np.array(
                [value for shingle_set in batch for value in shingle_set], np.uint64
            )
        )
        return Level.leaves(
            Ragged.of_lengths(hashes, list(map(len, batch))),
            first_id + np.arange(len(batch)),
            vocabulary,
        )

    vocabulary = Vocabulary.of(mix64(np.arange(10, dtype=np.uint64)))
    split = len(shingle_sets) // 10 + 1
    expected = {
        pair
        for pair in combinations(range(len(shingle_sets)), 2)
        if meets_jaccard_threshold(
            shingle_sets[pair[0]], shingle_sets[pair[1]], percent
        )
    }
    all_leaves = build_leaves(shingle_sets, 0)
    assert (
        set(map(tuple, find_similar_pairs(all_leaves, all_leaves, percent))) == expected
    )
    cross_pairs = find_similar_pairs(
        build_leaves(shingle_sets[:split], 0),
        build_leaves(shingle_sets[split:], split),
        percent,
    ) + [0, split]
    assert set(map(tuple, cross_pairs)) == {
        (i, j) for i, j in expected if i < split <= j
    }


@pytest.mark.parametrize(("words", "percent"), [(5, 80), (2, 45)])
def test_components_match_brute_force_with_multi_tile_blocks(
    spark, monkeypatch, words, percent
):
    monkeypatch.setattr(signature_forest, "TILE_SETS", 4)
    monkeypatch.setattr(signature_forest, "TILE_SHINGLES", 256)
    texts = generate_near_duplicate_groups(words, [200, 40, 9, 3, 2, 2, 1, 1, 1])
    expected = cluster_brute_force(list(enumerate(texts)), words, percent)
    assert_rows(find_jaccard_components(corpus(spark, texts), words, percent), expected)


def test_finds_all_links_between_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(signature_forest, "TILE_SETS", 8)
    texts = generate_near_duplicate_groups(7, [120, 20, 3, 2, 1])
    shingle_sets = list(map(shingles, texts))
    canonical_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    exact_links = [
        (doc_id, canonical_id, True)
        for doc_id, canonical_id in enumerate(canonical_ids)
        if canonical_id < doc_id
    ]
    pairs = combinations(sorted(set(canonical_ids)), 2)
    near_links = [
        (j, i, False)
        for i, j in pairs
        if meets_jaccard_threshold(shingle_sets[i], shingle_sets[j], 80)
    ]
    assert_rows(jaccard_links(corpus(spark, texts)), exact_links + near_links)


def test_tile_comparisons_scale_linearly_for_large_near_duplicate_group(
    spark, monkeypatch
):
    monkeypatch.setattr(signature_forest, "TILE_SETS", 8)
    pair_counts = []
    original_join_tiles = signature_forest._join_tiles

    def spy_join_tiles(pairs, *args):
        pair_counts.append(pairs.count())
        return original_join_tiles(pairs, *args)

    monkeypatch.setattr(signature_forest, "_join_tiles", spy_join_tiles)
    texts = [f"{generate_text(1, 100)} copy{doc_id}" for doc_id in range(800)]
    assert_rows(
        find_jaccard_components(corpus(spark, texts)),
        [(doc_id, 97, 0) for doc_id in range(800)],
    )
    assert sum(pair_counts) < 2 * 800 / 8


@pytest.mark.parametrize("links_per_task", [7, 1000])
def test_resolves_transitive_links_within_and_across_tasks(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    nodes = random.Random(0).sample(range(-50, 50), 100)
    chains = [nodes[:70], nodes[70:98], nodes[98:]]
    links_df = make_df(
        spark,
        "one long, other long",
        [link for chain in chains for link in pairwise(chain)],
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_rows(components.components(links_df), expected)


def test_jaccard_threshold_is_inclusive(spark):
    words = generate_text(1, 14).split()
    texts = [
        " ".join(words),
        " ".join(words[:12]).upper(),
        " ".join(words[3:]),
        "a b",
        "A\tb",
        "a b c",
    ]
    expected = [(0, 10, 0), (1, 8, 0), (2, 7, 2), (3, 1, 3), (4, 1, 3), (5, 1, 5)]
    assert_rows(find_jaccard_components(corpus(spark, texts)), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_assigns_component_to_every_row(spark, large_tables, rows):
    assert_rows(
        find_jaccard_components(make_edge_case_corpus(spark, rows)),
        cluster_brute_force(rows),
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_edge_case_corpus(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in [*range(1, 10), 9, None, -(2**63)]],
    )


def test_near_duplicate_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_rows(
        near_duplicate_groups(spark, data_dir),
        cluster_brute_force(read_table(spark, data_dir).collect()),
    )
