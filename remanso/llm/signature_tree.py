"""Set similarity join over a few hundred sets, using a synchronized traversal of two signature trees.

A leaf represents one set, with one bit per shingle. An internal node stores the OR of its children's bitmaps and
the range of their set sizes. The bits that two nodes share give an upper bound on the overlap of their descendant
sets, so a node pair is pruned as soon as that bound is too low. Bit indices are reassigned for each join, one per
shingle present on both sides, which makes the bound exact at the leaves.
"""

from dataclasses import dataclass

import numpy as np

from remanso.llm.ragged import Ragged
from remanso.llm.words import Vocabulary

FAN_OUT = 8
MIXED_COMPONENT = -1
_WORDS_PER_BATCH = 1 << 20


def meets_jaccard_threshold(overlap, left_size, right_size, percent: int):
    """Check whether the sizes and overlap give a Jaccard similarity of at least `percent`. Accepts arrays or columns."""
    return 100 * overlap >= percent * (left_size + right_size - overlap)


@dataclass(frozen=True)
class Level:
    """The nodes at one level of a signature tree.

    For each node, `shareable` is the maximum bit count among its sets, and `component` is their common
    component, or `MIXED_COMPONENT` if they differ.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    shareable: np.ndarray
    component: np.ndarray

    @classmethod
    def leaves(
        cls, sets: Ragged, components: np.ndarray, vocabulary: Vocabulary
    ) -> "Level":
        positions, bit_indices = vocabulary.find(sets.values)
        shared = sets.keep(positions)
        bitmaps = np.zeros((len(sets), len(vocabulary) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bitmaps,
            (shared.rows, bit_indices // 64),
            np.uint64(1) << (bit_indices % 64).astype(np.uint64),
        )
        return cls(bitmaps, sets.lengths, sets.lengths, shared.lengths, components)

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> "Level":
        starts = np.arange(0, len(self), FAN_OUT)
        min_component = np.minimum.reduceat(self.component, starts)
        max_component = np.maximum.reduceat(self.component, starts)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
            np.maximum.reduceat(self.shareable, starts),
            np.where(min_component == max_component, min_component, MIXED_COMPONENT),
        )

    def may_link(self, other: "Level", pairs: np.ndarray, percent: int) -> np.ndarray:
        """Filter to the node pairs whose subtrees could contain similar sets from different components."""
        left_idx, right_idx = pairs.T
        max_overlap = np.minimum(self.shareable[left_idx], other.shareable[right_idx])
        pairs = pairs[
            (100 * self.largest[left_idx] >= percent * other.smallest[right_idx])
            & (100 * other.largest[right_idx] >= percent * self.smallest[left_idx])
            & meets_jaccard_threshold(
                max_overlap, self.smallest[left_idx], other.smallest[right_idx], percent
            )
            & (
                (self.component[left_idx] != other.component[right_idx])
                | (self.component[left_idx] == MIXED_COMPONENT)
            )
        ]
        left_idx, right_idx = pairs.T
        max_overlap = np.bitwise_count(
            self.bitmaps[left_idx] & other.bitmaps[right_idx]
        ).sum(axis=1, dtype=np.int64)
        return pairs[
            meets_jaccard_threshold(
                max_overlap, self.smallest[left_idx], other.smallest[right_idx], percent
            )
        ]


def find_similar_pairs(left: Level, right: Level, percent: int) -> np.ndarray:
    """Return the (left, right) node pairs that survive pruning, recursively expanding the surviving parent pairs.

    In a self-join (`right is left`), each pair is returned once.
    """
    if max(len(left), len(right)) <= FAN_OUT:
        parent_pairs = np.zeros((1, 2), np.int64)
    else:
        parents = left.parents()
        parent_pairs = find_similar_pairs(
            parents, parents if right is left else right.parents(), percent
        )
    pairs = (
        FAN_OUT * parent_pairs[:, None]
        + np.indices((FAN_OUT, FAN_OUT)).reshape(2, -1).T
    ).reshape(-1, 2)
    left_idx, right_idx = pairs.T
    pairs = pairs[
        (left_idx < len(left))
        & (right_idx < len(right))
        & ((left_idx <= right_idx) | (right is not left))
    ]
    batches = np.array_split(
        pairs, len(pairs) * left.bitmaps.shape[1] // _WORDS_PER_BATCH + 1
    )
    return np.concatenate([left.may_link(right, batch, percent) for batch in batches])


def join_similar_sets(
    left: tuple[Ragged, np.ndarray],
    right: tuple[Ragged, np.ndarray] | None,
    percent: int,
) -> np.ndarray:
    """Return a (2, n) array of component ids, with one column per pair of similar sets in different components.

    Each side is a tuple of sets and their current component ids. If `right` is None, `left` is self-joined.
    """
    if right is None:
        shingles = np.sort(left[0].values)
        left_leaves = right_leaves = Level.leaves(
            *left, Vocabulary.of(shingles[1:][shingles[1:] == shingles[:-1]])
        )
    else:
        vocabulary = Vocabulary.of(
            right[0].values[Vocabulary.of(left[0].values).find(right[0].values)[0]]
        )
        left_leaves = Level.leaves(*left, vocabulary)
        right_leaves = Level.leaves(*right, vocabulary)
    left_idx, right_idx = find_similar_pairs(left_leaves, right_leaves, percent).T
    return np.stack(
        [left_leaves.component[left_idx], right_leaves.component[right_idx]]
    )
