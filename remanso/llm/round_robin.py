"""Deficit round-robin scheduling of token queues, with random access to any window.

In each round, every queue adds its quantum to its deficit counter. If the counter then covers the cost of a
run of tokens, the queue sends one run and deducts the cost. The remainder carries over across rounds and
windows (Shreedhar and Varghese, "Efficient Fair Queuing Using Deficit Round-Robin", 1996). All tokens are
enqueued up front, so after `r` rounds a queue has received `r` quanta and sent as many complete runs as
they cover. A task can therefore start at any window with the same deficit counters that a sequential
scheduler would have at that point.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from remanso.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    find_run_starts,
    concat_ranges,
)

# Deficits are fixed-point integers (one run is RUN_COST units), so rounding errors do not accumulate.
_RUN_COST_BITS = 20
RUN_COST = 1 << _RUN_COST_BITS


@dataclass(frozen=True)
class RoundRobin:
    """A schedule that fills windows of `window` tokens from queues of `sizes` tokens, `run` tokens at a time."""

    sizes: np.ndarray
    quanta: np.ndarray
    window: int
    run: int

    @classmethod
    def of(
        cls,
        sizes: Sequence[int],
        weights: Sequence[float],
        window_size: int,
        run_length: int,
    ) -> "RoundRobin":
        """Build a schedule where the highest-weight queue sends one run per round and the rest send proportionally."""
        quanta = np.round(RUN_COST * np.array(weights, float) / max(weights, default=1))
        return cls(
            np.array(sizes, np.int64),
            np.maximum(quanta, 1).astype(np.int64),
            window_size,
            run_length,
        )

    def sent_after(self, rounds: np.ndarray) -> np.ndarray:
        """Count the tokens sent by each queue (columns) after `rounds`, given per row or per row and queue."""
        credits = (
            np.minimum(rounds.reshape(len(rounds), -1), self._last_rounds())
            * self.quanta
        )
        return np.minimum((credits >> _RUN_COST_BITS) * self.run, self.sizes)

    def turns(
        self, queues: np.ndarray | int, starts: np.ndarray | int, ends: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split token spans, each a `[start, end)` range of its queue, into one segment per window.

        Returns each segment's window index, offset in the concatenated spans, and offset in the window.
        Within a window, each queue's tokens are contiguous and appear in queue order.
        """
        queues, starts, ends = np.atleast_1d(queues, starts, ends)
        is_earlier_queue = np.arange(len(self.sizes)) < queues[:, None]
        run_counts = -(-ends // self.run) - starts // self.run
        runs = Ragged.of_lengths(
            concat_ranges(starts // self.run, run_counts), run_counts
        )
        rounds = self._round_of(runs.values + 1, self.quanta[queues[runs.rows]])
        positions = self.sent_after(
            rounds[:, None] - 1 + is_earlier_queue[runs.rows]
        ).sum(axis=1)
        first = positions // self.window
        last = (positions + self.run - 1) // self.window
        span_ids = np.repeat(runs.rows, last - first + 1)
        windows = concat_ranges(first, last - first + 1)
        unique_indices = find_run_starts(span_ids, windows)
        span_ids = span_ids[unique_indices]
        windows = windows[unique_indices]

        boundaries = np.union1d(windows, windows + 1)
        # The known runs on either side of a window boundary narrow the binary search for its round.
        round_bounds = np.concatenate(
            [[0], np.sort(rounds) - 1, [self._last_rounds().max()]]
        )
        runs_started = np.searchsorted(
            np.sort(positions), boundaries * self.window, "right"
        )
        sent = self._sent_before(
            boundaries * self.window,
            round_bounds[runs_started],
            round_bounds[runs_started + 1],
        )

        row = np.searchsorted(boundaries, windows)
        queue = queues[span_ids]
        low = np.maximum(sent[row, queue], starts[span_ids])
        high = np.minimum(sent[row + 1, queue], ends[span_ids])
        input_offsets = (
            lengths_to_offsets(ends - starts)[span_ids] + low - starts[span_ids]
        )
        window_offsets = (
            ((sent[row + 1] - sent[row]) * is_earlier_queue[span_ids]).sum(axis=1)
            + low
            - sent[row, queue]
        )
        is_nonempty = low < high
        return (
            windows[is_nonempty],
            input_offsets[is_nonempty],
            window_offsets[is_nonempty],
        )

    def _last_rounds(self) -> np.ndarray:
        return self._round_of(-(-self.sizes // self.run), self.quanta)

    @staticmethod
    def _round_of(run_counts: np.ndarray, quanta: np.ndarray) -> np.ndarray:
        """Return the first round in which the accumulated quanta cover `run_counts` runs."""
        return -(-run_counts * RUN_COST // quanta)

    def _sent_before(
        self, positions: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Count the tokens sent per queue before each output position, given bounds on the completed rounds."""
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active] + 1) // 2
            is_complete = self.sent_after(mid).sum(axis=1) <= positions[active]
            low[active[is_complete]], high[active[~is_complete]] = (
                mid[is_complete],
                mid[~is_complete] - 1,
            )
        sent = self.sent_after(low)
        next_round_tokens = self.sent_after(low + 1) - sent
        remaining = (
            positions[:, None]
            - sent.sum(axis=1, keepdims=True)
            - (next_round_tokens.cumsum(axis=1) - next_round_tokens)
        )
        return sent + np.clip(remaining, 0, next_round_tokens)
