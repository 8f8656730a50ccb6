"""Collinear chaining of seed matches between two texts, and alignment of chains into passages.

An anchor is a pair of word positions at which the query text (`ours`) and the source text
(`theirs`) contain the same seed.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import count, islice, pairwise
from typing import NamedTuple

import numpy as np

from reelgauge.llm.batches import run_length_encode

Anchor = tuple[int, int]

# An alignment is extended past an edit only if that gains more than this many words.
_EDIT_COST = 3


@dataclass(frozen=True)
class PassageRules:
    """Thresholds and search parameters for duplicate passages. Lengths are in words."""

    min_words: int = 50
    # Identity is one minus the number of edits per word.
    min_identity: float = 0.8
    # The gap length, in both texts, whose penalty cancels the score of one anchor in a chain.
    gap_words: int = 60
    # A passage ends where the gap between two matches needs more edits than this.
    max_gap_edits: int = 8

    @property
    def reach(self) -> int:
        """Maximum extension of a passage beyond its outermost anchors."""
        return self.min_words * 3 // 2

    def _worst_cases(self) -> Iterator[tuple[int, int]]:
        """Yield, per length, the minimum number of unedited words and the most runs they form."""
        for length in range(self.min_words, 2 * self.min_words + 1):
            max_edits = max(
                n for n in range(length) if 1 - n / length >= self.min_identity
            )
            yield length - max_edits, max_edits + 1

    @cached_property
    def seed_words(self) -> int:
        """Length of the exact match guaranteed in every passage, wherever its edits occur."""
        return min(math.ceil(matches / runs) for matches, runs in self._worst_cases())

    @cached_property
    def min_seeds(self) -> int:
        """Number of exact seed matches guaranteed in every passage."""
        loss_per_run = self.seed_words - 1
        return min(
            matches - loss_per_run * runs for matches, runs in self._worst_cases()
        )

    @property
    def end_words(self) -> int:
        """Length of the exact match at each end of a passage; fewer words cannot offset an edit."""
        return min(_EDIT_COST, self.seed_words)

    @cached_property
    def min_ends(self) -> int:
        """Number of matching n-grams of length `end_words` guaranteed in every passage."""
        loss_per_run = self.end_words - 1
        return min(
            matches - loss_per_run * runs for matches, runs in self._worst_cases()
        )


class Passage(NamedTuple):
    """A query word range [start, end), the source range it duplicates, and the edit count."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        """One minus the edit count divided by the length of the longer range."""
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class _MaxFenwickTree:
    """Fenwick tree for prefix maxima of positive values, with O(log n) updates and queries."""

    def __init__(self, size: int):
        self._nodes = [0] * (size + 1)

    def offer(self, rank: int, value: int) -> None:
        nodes, node = self._nodes, rank + 1
        while node < len(nodes) and nodes[node] < value:
            nodes[node] = value
            node += node & -node

    def best_below(self, rank: int) -> int:
        nodes, best = self._nodes, 0
        while rank:
            if nodes[rank] > best:
                best = nodes[rank]
            rank &= rank - 1
        return best


def collinear_chains(anchors: Sequence[Anchor], gap_words: int) -> list[list[Anchor]]:
    """Split the anchors into chains with increasing positions in both texts, best chain first.

    A chain scores `2 * gap_words` per anchor, minus one for each word it advances in either text.
    This penalty is separable by anchor, so finding the best predecessor is a prefix maximum query.
    """
    # Sort ties by descending source position, so anchors at one query position cannot be chained.
    sorted_anchors = sorted(anchors, key=lambda anchor: (anchor[0], -anchor[1]))
    steps = ((x - a, y - b) for (a, b), (x, y) in pairwise(sorted_anchors))
    if all(
        query_step > 0 and 0 < source_step < 2 * gap_words - query_step
        for query_step, source_step in steps
    ):
        return [sorted_anchors] if sorted_anchors else []
    ranks = {
        pos: rank for rank, pos in enumerate(sorted({pos for _, pos in sorted_anchors}))
    }
    tree = _MaxFenwickTree(len(ranks))
    scores = []
    predecessors = {}
    for index, (query_pos, source_pos) in enumerate(sorted_anchors):
        # Each tree value packs a score and its anchor index into one integer.
        prefix_score, predecessor = divmod(
            tree.best_below(ranks[source_pos]), len(sorted_anchors)
        )
        prefix_score -= query_pos + source_pos
        predecessors[index], prefix_score = (
            (predecessor, prefix_score) if prefix_score > 0 else (None, 0)
        )
        scores.append(2 * gap_words + prefix_score)
        tree.offer(
            ranks[source_pos],
            (scores[-1] + query_pos + source_pos) * len(sorted_anchors) + index,
        )

    chains = []
    for index in sorted(predecessors, key=scores.__getitem__, reverse=True):
        chain = []
        while index in predecessors:
            chain.append(sorted_anchors[index])
            index = predecessors.pop(index)
        if chain:
            chains.append(chain[::-1])
    return chains


def dense_collinear_chains(
    ours: np.ndarray, theirs: np.ndarray, gap_words: int
) -> Iterator[list[Anchor]]:
    """Compute `collinear_chains` for repetitive texts, which have many anchors per word.

    Anchors at the same query position are scored in one vectorised step, and chains are traced
    back lazily.
    """
    order = np.lexsort([-theirs, ours])
    ours = ours[order]
    theirs = theirs[order]
    bits = len(order).bit_length()
    source_positions, ranks = np.unique(theirs, return_inverse=True)
    index_mask, next_ranks = 2**bits - 1, ranks + 1
    base_scores = (ours.astype(np.int64) + theirs) << bits | index_mask
    gains = (2 * gap_words << bits) + np.arange(len(ours)) - index_mask
    prefix_max = np.zeros(len(source_positions) + 1, np.int64)
    prefix_scores = np.empty_like(base_scores)
    for start, end in pairwise(run_length_encode(ours)[1].tolist()):
        prefix_scores[start:end] = best = np.maximum(
            prefix_max[ranks[start:end]], base_scores[start:end]
        )
        prefix_max[next_ranks[start:end]] = np.maximum(
            (best | index_mask) + gains[start:end], prefix_max[next_ranks[start:end]]
        )
        np.maximum.accumulate(prefix_max, out=prefix_max)

    predecessors = np.where(prefix_scores > base_scores, prefix_scores & index_mask, -1)
    is_unvisited = [True] * len(ours) + [False]
    for index in np.argsort(
        (base_scores >> bits) - (prefix_scores >> bits), kind="stable"
    ).tolist():
        chain = []
        while is_unvisited[index]:
            chain.append(index)
            is_unvisited[index], index = False, predecessors[index]
        if chain:
            yield list(zip(ours[chain].tolist(), theirs[chain].tolist()))[::-1]


def _wavefronts(ours: Sequence, theirs: Sequence) -> Iterator[tuple[range, list[int]]]:
    """Yield the diagonals and the furthest query offset on each (Ukkonen 1985).

    There is one wavefront per edit count, starting from zero.
    """
    query_len = len(ours)
    source_len = len(theirs)
    min_diagonal = 1
    wavefront = []
    for edits in count():
        diagonals = range(-min(edits, source_len), min(edits, query_len) + 1)
        previous = [-1, -1, *wavefront, -1, -1][diagonals.start - min_diagonal + 1 :]
        min_diagonal, wavefront = diagonals.start, []
        # The next edit deletes a query word, substitutes one, or inserts a source word.
        for diagonal, deletion, substitution, offset in zip(
            diagonals, previous, previous[1:], previous[2:]
        ):
            if deletion >= offset:
                offset = deletion + 1
            if substitution >= offset:
                offset = substitution + 1
            limit = (
                query_len
                if query_len < source_len + diagonal
                else source_len + diagonal
            )
            while offset < limit and ours[offset] == theirs[offset - diagonal]:
                offset += 1
            wavefront.append(offset if offset < limit else limit)
        yield diagonals, wavefront


def edit_distance(ours: Sequence, theirs: Sequence, at_most: int) -> float:
    """Return the word-level edit distance, or infinity if it exceeds `at_most`."""
    if ours == theirs:
        return 0
    final_diagonal = len(ours) - len(theirs)
    if abs(final_diagonal) > at_most:
        return math.inf
    for edits, (diagonals, wavefront) in enumerate(
        islice(_wavefronts(ours, theirs), at_most + 1)
    ):
        if final_diagonal in diagonals and wavefront[
            final_diagonal - diagonals.start
        ] == len(ours):
            return edits
    return math.inf


def _break_even_ngrams(words: Sequence) -> Iterator[tuple]:
    """Return all n-grams of `_EDIT_COST` words, the shortest match that offsets one edit."""
    return zip(*[words[offset:] for offset in range(_EDIT_COST)])


def _extend_alignment(
    ours: Sequence, theirs: Sequence, patience: int
) -> tuple[int, int, int]:
    """Return the query length, source length and edit count of the best prefix alignment."""
    prefix_len, limit = 0, min(len(ours), len(theirs))
    while prefix_len < limit and ours[prefix_len] == theirs[prefix_len]:
        prefix_len += 1
    lookahead = slice(prefix_len, prefix_len + _EDIT_COST * (patience + 1))
    if set(_break_even_ngrams(ours[lookahead])).isdisjoint(
        _break_even_ngrams(theirs[lookahead])
    ):
        return prefix_len, prefix_len, 0
    return _extend_with_edits(tuple(ours), tuple(theirs), patience)


# Cached because duplicate and repetitive texts request the same extension many times.
@lru_cache(maxsize=1024)
def _extend_with_edits(
    ours: tuple, theirs: tuple, patience: int
) -> tuple[int, int, int]:
    best_score, best = 0, (0, 0, 0)
    for edits, (diagonals, wavefront) in enumerate(_wavefronts(ours, theirs)):
        if max(wavefront) - _EDIT_COST * edits > best_score:
            for diagonal, offset in zip(diagonals, wavefront):
                if (
                    score := offset - max(diagonal, 0) - _EDIT_COST * edits
                ) > best_score:
                    best_score = score
                    best = (offset, offset - diagonal, edits)
        can_improve = (
            min(len(ours), len(theirs)) - _EDIT_COST * (edits + 1) > best_score
        )
        if edits - best[2] >= patience or not can_improve:
            return best


def align_chain(
    ours: Sequence, theirs: Sequence, chain: Sequence[Anchor], rules: PassageRules
) -> Iterator[Passage]:
    """Yield the passages along a chain that meet the length and identity thresholds.

    The gaps between anchors are aligned and both ends are extended. A segment that fails is split
    at the gap with the most edits and retried, so a poorly aligned region never masks a good one.
    """
    gap_edits = [
        edit_distance(
            ours[a:b], theirs[c:d], max(rules.max_gap_edits, (b - a) // _EDIT_COST)
        )
        for (a, c), (b, d) in pairwise(chain)
    ]
    segments = [(0, len(gap_edits))]
    while segments:
        first, last = segments.pop()
        inner_edits = sum(gap_edits[first:last])
        if inner_edits < math.inf:
            (a, c), (b, d), max_extension = chain[first], chain[last], rules.reach
            left_context = (
                ours[max(a - max_extension, 0) : a][::-1],
                theirs[max(c - max_extension, 0) : c][::-1],
            )
            left = _extend_alignment(*left_context, rules.max_gap_edits)
            right_context = ours[b : b + max_extension], theirs[d : d + max_extension]
            can_reach_min_words = (
                left[0] + b - a + len(right_context[0]) >= rules.min_words
            )
            right = (
                _extend_alignment(*right_context, rules.max_gap_edits)
                if can_reach_min_words
                else (0, 0, 0)
            )
            edits = left[2] + inner_edits + right[2]
            passage = Passage(
                a - left[0], b + right[0], c - left[1], d + right[1], edits
            )
            is_long_enough = passage.end - passage.start >= rules.min_words
            if is_long_enough and passage.identity >= rules.min_identity:
                yield passage
                continue
        if inner_edits:
            worst_gap = max(range(first, last), key=gap_edits.__getitem__)
            segments += [(worst_gap + 1, last), (first, worst_gap)]
