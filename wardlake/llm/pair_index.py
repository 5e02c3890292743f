"""Apply byte-pair merges to many words at once, using an index of pair occurrences.

The words are stored as a single linked list of symbols. The index maps the rank of every mergeable
pair to all its positions in that list. Ranks are applied in ascending order, each to all words in
one step, and a merge adds only its two new adjacent pairs to the index.
"""

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# Word boundary sentinel, placed before, between and after the words.
GAP = -1
_ABSORBED = -2
_INDEX_BATCH_SIZE = 1 << 17


class MergeTable:
    """A vocabulary's merge rules in rank order, each as (left, right, merged) symbol ids."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self._rules = rules
        rank_by_pair = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        self._pairs = np.array([*sorted(rank_by_pair), np.iinfo(np.int64).max])
        self._ranks = np.array(
            [rank_by_pair[pair] for pair in sorted(rank_by_pair)], np.int32
        )
        # Track merges whose output is an input to a lower rank. Rare in trained vocabularies.
        self._interrupted, seen_inputs = set(), set()
        for rank, (left, right, merged) in enumerate(rules):
            if merged in seen_inputs:
                self._interrupted.add(rank)
            seen_inputs.update((left, right))

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """Return the merged symbols. Each word merges its lowest rank first, leftmost on ties."""
        symbols = symbols.astype(np.int64)
        last_pos = len(symbols) - 1
        word_boundaries = np.flatnonzero(symbols == GAP)
        next_pos = np.arange(1, last_pos + 2)
        prev_pos = np.arange(-1, last_pos)
        # Pack positions as bytes: most arrive a few at a time, so array overhead would dominate.
        positions_by_rank: dict[int, bytearray] = {}
        rank_heap: list[int] = []

        def index_pairs(positions: np.ndarray) -> None:
            for rank, matches in self._by_rank(
                symbols[positions] << 32 | symbols[next_pos[positions]], positions
            ):
                if rank not in positions_by_rank:
                    heapq.heappush(rank_heap, rank)
                    positions_by_rank[rank] = bytearray()
                positions_by_rank[rank] += matches.tobytes()

        for start in range(0, last_pos, _INDEX_BATCH_SIZE):
            index_pairs(np.arange(start, min(start + _INDEX_BATCH_SIZE, last_pos)))
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left, right, merged = self._rules[rank]
            positions = np.frombuffer(positions_by_rank.pop(rank), np.intp)
            positions = positions[
                (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
            ]
            if not len(positions):
                continue
            if rank in self._interrupted:
                positions = np.unique(positions)
                is_leftmost = (
                    np.diff(word_boundaries.searchsorted(positions), prepend=0) > 0
                )
                index_pairs(positions[~is_leftmost])
                positions = positions[is_leftmost]
            elif left == right:
                positions = _select_non_overlapping(np.unique(positions), next_pos)
            right_positions = next_pos[positions]
            symbols[positions], symbols[right_positions] = merged, _ABSORBED
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[positions]] = positions
            index_pairs(np.concatenate([prev_pos[positions], positions]))
        return symbols[symbols != _ABSORBED]

    def _by_rank(
        self, pairs: np.ndarray, positions: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        pair_indexes = self._pairs.searchsorted(pairs)
        is_mergeable = self._pairs[pair_indexes] == pairs
        ranks = self._ranks[pair_indexes[is_mergeable]]
        if not len(ranks):
            return []
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[is_mergeable][order]
        boundaries = [
            0,
            *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist(),
            len(ranks),
        ]
        return [
            (int(ranks[start]), positions[start:end])
            for start, end in pairwise(boundaries)
        ]


def _select_non_overlapping(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Select every other position in each run of overlapping pairs, as in ``aaaa``."""
    indexes = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indexes - np.maximum.accumulate(indexes * is_run_start)) % 2 == 0]
