"""A BM25 inverted index that uses block-max WAND to retrieve all items meeting a score threshold.

Implements the algorithm of Ding and Suel ("Faster Top-k Document Retrieval Using Block-Max Indexes", 2011)
with a fixed threshold. Each step is vectorized with NumPy across thousands of queries.
"""

from dataclasses import dataclass

import numpy as np

from remanso.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    find_run_starts,
    concat_ranges,
)
from remanso.llm.words import Vocabulary

K1 = 1.2
B = 0.75
# Impacts are rounded up to integer multiples of 1 / _FIXED_POINT_SCALE so that bounds and scores sum exactly.
_FIXED_POINT_SCALE = 1 << 24


@dataclass(frozen=True)
class CollectionStats:
    """BM25 statistics for the full collection, of which an index may cover only a subset.

    `holders` is the collection-wide document frequency of each term in the index, in ascending term hash order.
    """

    items: int
    mean_length: float
    holders: np.ndarray


@dataclass(frozen=True)
class Bm25Index:
    """An inverted index whose postings are `term * stride + item` keys in ascending order.

    Each posting list ends with the sentinel item `stride - 1`.
    """

    terms: Vocabulary
    stride: int
    postings: np.ndarray
    impacts: np.ndarray
    term_maxima: np.ndarray
    block_ends: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def build(
        cls,
        items: Ragged,
        core_mask: np.ndarray,
        stats: CollectionStats,
        block_size: int = 32,
    ) -> "Bm25Index":
        """Index rows of term hashes, normalizing scores so that a query of exactly an item's core terms scores 1."""
        terms = Vocabulary.of(items.values)
        stride = len(items) + 1
        keys = terms.find(items.values)[1] * stride + items.rows
        sentinels = np.arange(len(terms)) * stride + len(items)
        postings, term_freq = np.unique(
            np.concatenate([keys, sentinels]), return_counts=True
        )
        term, item = np.divmod(postings, stride)

        list_lengths = np.bincount(term)
        idf = np.log(1 + (stats.items - stats.holders + 0.5) / (stats.holders + 0.5))
        relative_length = np.append(items.lengths / stats.mean_length, np.inf)
        weights = (
            idf[term]
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * relative_length[item]))
        )
        core_scores = np.bincount(item, weights * np.isin(postings, keys[core_mask]))
        impacts = np.ceil(
            _FIXED_POINT_SCALE
            * weights
            / np.where(core_scores > 0, core_scores, np.inf)[item]
        ).astype(np.int64)

        block_starts = np.flatnonzero(concat_ranges(0, list_lengths) % block_size == 0)
        block_ends = postings[np.append(block_starts[1:], len(postings)) - 1]
        term_maxima = np.maximum.reduceat(
            impacts, lengths_to_offsets(list_lengths)[:-1]
        )
        return cls(
            terms,
            stride,
            postings,
            impacts,
            term_maxima,
            block_ends,
            np.maximum.reduceat(impacts, block_starts),
        )

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query, item, score) at or above a positive threshold, given paired query and term ids."""
        min_score = int(np.ceil(threshold * _FIXED_POINT_SCALE))
        results = []
        pairs = np.sort(query_ids * len(self.terms) + term_ids)
        query, term = np.divmod(pairs[find_run_starts(pairs)], len(self.terms))
        can_reach_threshold = (np.bincount(query, self.term_maxima[term]) >= min_score)[
            query
        ]
        query, term = query[can_reach_threshold], term[can_reach_threshold]
        item = self.postings[self._seek(term, 0)] % self.stride
        while len(query):
            order = np.argsort(query * self.stride + item, kind="stable")
            query, term, item = query[order], term[order], item[order]
            item = self._step(query, term, item, min_score, results)
            query, term, item = (
                column[item < self.stride - 1] for column in (query, term, item)
            )
        return results

    def _step(
        self,
        query: np.ndarray,
        term: np.ndarray,
        item: np.ndarray,
        min_score: int,
        results: list,
    ) -> np.ndarray:
        """Evaluate one pivot per query, append matches to `results`, and return each cursor's new item.

        Cursors must be sorted by query and item.
        """
        query_starts = find_run_starts(query)
        sentinel = self.stride - 1
        group = np.repeat(
            np.arange(len(query_starts)), np.diff(query_starts, append=len(query))
        )

        # The pivot is the first item at which the posting lists' cumulative upper bound reaches the threshold.
        bounds = lengths_to_offsets(self.term_maxima[term])
        pivot = np.minimum.reduceat(
            np.where(
                bounds[1:] - bounds[query_starts][group] >= min_score, item, sentinel
            ),
            query_starts,
        )
        item = np.where(pivot[group] == sentinel, sentinel, item)
        is_leading = (item <= pivot[group]) & (item < sentinel)
        leading_terms = term[is_leading]
        leading_groups = group[is_leading]

        # The block maxima at the pivot give a tighter upper bound without reading any postings.
        block = np.searchsorted(
            self.block_ends, leading_terms * self.stride + pivot[leading_groups]
        )
        is_candidate = (
            np.bincount(leading_groups, self.block_maxima[block], len(query_starts))
            >= min_score
        )
        scored_groups = leading_groups[is_candidate[leading_groups]]
        posting_idx = self._seek(
            leading_terms[is_candidate[leading_groups]], pivot[scored_groups]
        )
        on_pivot = self.postings[posting_idx] % self.stride == pivot[scored_groups]
        scores = np.bincount(
            scored_groups, self.impacts[posting_idx] * on_pivot, len(query_starts)
        )
        hits = np.flatnonzero(scores >= min_score)
        results += zip(
            query[query_starts[hits]].tolist(),
            pivot[hits].tolist(),
            (scores[hits] / _FIXED_POINT_SCALE).tolist(),
        )

        # If the block-max bound is below the threshold, no item can match until a block ends or another list begins.
        next_item = np.minimum.reduceat(
            np.where(is_leading, sentinel, item), query_starts
        )
        np.minimum.at(
            next_item, leading_groups, self.block_ends[block] % self.stride + 1
        )
        next_item[is_candidate] = pivot[is_candidate] + 1
        item[is_leading] = (
            self.postings[self._seek(leading_terms, next_item[leading_groups])]
            % self.stride
        )
        return item

    def _seek(self, term_ids: np.ndarray, item_ids: np.ndarray | int) -> np.ndarray:
        """Return the index of each term's first posting at or after the given item."""
        return np.searchsorted(self.postings, term_ids * self.stride + item_ids)
