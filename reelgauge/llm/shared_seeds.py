"""Find duplicate passages between later occurrences of a seed.

A seed's first occurrence may be too short or too different to match. Texts that share a seed are
all anchored to that occurrence, so excerpts anchored to the same document are searched together,
and any seed not covered by a passage is checked against every earlier occurrence. Alignment is
skipped only for pairs that provably contain no passage.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from reelgauge.llm.batches import (
    slice_batches,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_length_encode,
    window_hashes,
)
from reelgauge.llm.chaining import (
    Anchor,
    PassageRules,
    align_chain,
    collinear_chains,
    dense_collinear_chains,
)
from reelgauge.llm.first_uses import word_hashes

_CANDIDATES_AT_ONCE = 256
_STRETCHES_AT_ONCE = 512
# Reading this many index entries costs about as much as checking one candidate.
_ENTRIES_PER_CANDIDATE = 128
# Above this many anchors per seed, chaining per seed is faster than chaining per anchor.
_CROWDED_ANCHORS = 4


def _edits_per_seed(rules: PassageRules) -> float:
    """Return the number of edits that `min_identity` allows per intact seed."""
    edit_rate = 1 - rules.min_identity
    intact_rate = 1 - edit_rate * rules.seed_words
    return max(edit_rate / intact_rate, 1) + 1e-9 if intact_rate > 0 else math.inf


def dense_seed_mask(
    rows: np.ndarray, positions: np.ndarray, length: float, rules: PassageRules
) -> np.ndarray:
    """Flag the seeds at `positions` dense enough to form a `length`-word passage on their own.

    An edit breaks at most `seed_words` seeds, so the gaps give a lower bound on a span's edits,
    while `min_identity` caps the edits per intact seed. `rows` is each seed's 0-based text index.
    """
    width = rules.seed_words
    max_edits = _edits_per_seed(rules)
    counts = np.bincount(rows)
    if not len(rows) or max_edits == math.inf:
        return counts[rows] >= rules.min_seeds
    # `return_index` makes np.unique use a sort that is fast on presorted input.
    keys = rows.astype(np.int64) << 32 | positions
    keys, _, inverse = np.unique(keys, return_index=True, return_inverse=True)
    indices = np.arange(len(keys))
    slack = max_edits * (width - 1)
    # Cap each gap once it exceeds the combined edit budget of the texts on both sides.
    num_seeds = counts[keys >> 32]
    max_gaps = width * (
        max_edits * (num_seeds[:-1] + num_seeds[1:]) + slack + 2
    ).astype(np.int64)
    offsets = counts_to_offsets(np.minimum(np.diff(keys), max_gaps))
    excess = (
        counts_to_offsets((np.diff(offsets) + width - 2) // width) - max_edits * indices
    )
    slack += 1e-6
    max_end = (
        np.minimum.accumulate(excess[::-1])[::-1].searchsorted(excess + slack, "right")
        - 1
    )
    # A span that is too short needs one extra edit for every `width` missing words.
    gain = offsets / width - excess
    min_end = gain.searchsorted(gain + length / width - 1 - slack)
    is_start = max_end >= np.maximum(min_end, indices + rules.min_seeds - 1)
    return (np.maximum.accumulate(np.where(is_start, max_end, -1)) >= indices)[inverse]


def _count_within_distance(
    positions: np.ndarray, others: np.ndarray, reach: int
) -> np.ndarray:
    others = np.sort(others, kind="stable")
    return others.searchsorted(positions + reach, "right") - others.searchsorted(
        positions - reach
    )


def find_unresolved_anchors(
    rows: np.ndarray, positions: np.ndarray, passages: pa.Array, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the unresolved anchors and of all anchors near them.

    An anchor is unresolved if it is outside its row's `passages` but could be part of another.
    """
    keys = rows.astype(np.int64) << 32 | positions
    prefix = (
        offsets_to_row_indices(
            counts_to_offsets(passages.value_lengths().fill_null(0).to_numpy())
        )
        << 32
    )
    starts, ends = (
        prefix | passages.flatten().field(name).to_numpy() for name in ("start", "end")
    )
    order = np.argsort(starts)
    max_ends = np.maximum.accumulate(np.append(0, ends[order]))
    unresolved = (
        keys + rules.seed_words > max_ends[starts[order].searchsorted(keys, "right")]
    )
    # Skip fully covered rows: most anchors come from whole-document duplicates.
    indices = np.flatnonzero(
        np.bincount(rows[unresolved], minlength=len(passages))[rows]
    )
    keys = keys[indices]
    masks = np.zeros((2, len(rows)), bool)
    unresolved = unresolved[indices] & dense_seed_mask(
        rows[indices], positions[indices], rules.min_words, rules
    )
    unresolved[unresolved] = (
        _count_within_distance(keys[unresolved], keys, rules.reach) >= rules.min_seeds
    )
    masks[:, indices] = (
        unresolved,
        _count_within_distance(keys, keys[unresolved], rules.reach) > 0,
    )
    return masks[0], masks[1]


def _iter_growing_batches(candidates: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield `candidates` in batches of increasing size.

    A search usually stops at the first match, so work stays proportional to that match's position.
    """
    while len(candidates):
        yield candidates[:size]
        candidates = candidates[size:]
        size = min(4 * size, _CANDIDATES_AT_ONCE)


def _pair_endpoints(
    start_slack: np.ndarray, end_slack: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flag, per row, the endpoints of all pairs with start <= end and start slack <= end slack."""
    max_end_slack = np.maximum.accumulate(end_slack[:, ::-1], axis=1)[:, ::-1]
    return (
        start_slack <= max_end_slack,
        np.minimum.accumulate(start_slack, axis=1) <= end_slack,
    )


class _NgramIndex:
    """Inverted index of fixed-width word n-grams over concatenated excerpts.

    `users` stores the posting lists, in which an excerpt appears once per distinct n-gram. For each
    position, `users_before` counts the earlier excerpts in that n-gram's posting list.
    """

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray, width: int):
        keys = window_hashes(hashes, width)
        self.width, self._offsets = width, offsets
        # Packing each position into its hash and sorting is much faster than a stable argsort. A
        # collision between truncated hashes only adds a false-positive candidate.
        position_bits = len(keys).bit_length()
        keys &= 2**64 - 2**position_bits
        keys |= np.arange(len(keys), dtype=np.uint32)
        keys.sort()
        positions = keys.astype(np.int32) & (2**position_bits - 1)
        keys >>= position_bits
        is_first = np.append(True, keys[1:] != keys[:-1])
        del keys
        rows = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))[
            positions
        ]
        is_posting = is_first | np.append(True, rows[1:] != rows[:-1])
        self.users = rows[is_posting]
        self.lists = np.flatnonzero(is_first[is_posting]).astype(np.int32)
        self.ids, self.users_before = np.empty((2, len(positions)), np.int32)
        self.ids[positions] = ids = np.cumsum(is_first, dtype=np.int32) - 1
        self.users_before[positions] = (
            np.cumsum(is_posting, dtype=np.int32) - 1 - self.lists[ids]
        )
        self._columns = np.zeros(len(self.lists), np.int32)

    def earlier_users(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the earlier excerpts containing any n-gram at `places`, with their hit counts."""
        postings = self.users[
            concat_ranges(self.lists[self.ids[places]], self.users_before[places])
        ]
        excerpts, bounds = run_length_encode(np.sort(postings))
        return excerpts, bounds[1:] - bounds[:-1]

    def held_by(self, excerpts: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return a mask of which excerpts contain each n-gram in the word range [start, end)."""
        query_ids = self.ids[start : end - self.width + 1]
        starts = self._offsets[excerpts]
        sizes = self._offsets[excerpts + 1] - starts - self.width + 1
        self._columns[query_ids] = np.arange(1, len(query_ids) + 1)
        hits = np.zeros((len(excerpts), len(query_ids) + 1), bool)
        rows = np.repeat(np.arange(len(excerpts)), sizes)
        hits[rows, self._columns[self.ids[concat_ranges(starts, sizes)]]] = True
        hits = hits[:, self._columns[query_ids]]
        self._columns[query_ids] = 0
        return hits


class _ExcerptIndex:
    """Index for finding the earlier excerpts that a query span may duplicate."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray, rules: PassageRules):
        self._rules = rules
        self._hashes = hashes
        self._offsets = offsets
        self._ends = _NgramIndex(hashes, offsets, rules.end_words)
        self._links = _NgramIndex(hashes, offsets, min(2, rules.end_words))
        # Minimum distance between the starts of a passage's first and last n-grams.
        self._apart = rules.min_words - rules.end_words

    def _possible_ends(
        self, hits: np.ndarray, bigram_hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Flag possible passage starts and ends, given which query n-grams a source contains.

        An edit breaks at most two bigrams, which bounds how many can be missing.
        """
        identity = self._rules.min_identity
        size = hits.shape[1]
        min_distance = self._apart
        rate = (1 - identity) * max(2, 1 / identity) if identity else 1
        slack = (
            rate * np.arange(size)
            - (np.cumsum(~bigram_hits, axis=1) - ~bigram_hits)[:, :size]
        )
        start_slack = np.where(hits, slack, np.inf)[:, : size - min_distance]
        end_slack = np.where(hits, slack + rate * self._ends.width + 1e-6, -np.inf)[
            :, min_distance:
        ]
        return _pair_endpoints(start_slack, end_slack)

    def _narrowed_by_words(
        self,
        excerpts: np.ndarray,
        words: np.ndarray,
        can_start: np.ndarray,
        can_end: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filter the excerpts and their `_possible_ends` masks by overlap with the query `words`.

        A word costs an edit if the source lacks it or contains it less often than the passage does.
        """
        identity = self._rules.min_identity
        min_words = self._rules.min_words
        vocab, query_ids = np.unique(words, return_inverse=True)
        row_offsets = np.arange(len(excerpts)) * len(vocab)
        num_cells = len(excerpts) * len(vocab)
        sizes = self._offsets[excerpts + 1] - self._offsets[excerpts]
        source_words = self._hashes[concat_ranges(self._offsets[excerpts], sizes)]
        query_ids = row_offsets[:, None] + query_ids
        columns = vocab[:-1].searchsorted(source_words)
        source_counts = np.bincount(
            np.repeat(row_offsets, sizes) + columns,
            vocab[columns] == source_words,
            num_cells,
        )

        slack = np.cumulative_sum(
            (source_counts[query_ids] > 0) - identity, axis=1, include_initial=True
        )
        can_start, can_end = _pair_endpoints(
            np.where(can_start, slack[:, :-min_words], np.inf),
            np.where(can_end, slack[:, min_words:] + 1e-6, -np.inf),
        )
        positions = np.arange(len(words))
        in_span = positions >= can_start.argmax(axis=1)[:, None]
        in_span &= positions[::-1] >= can_end[:, ::-1].argmax(axis=1)[:, None]
        matches = np.minimum(
            np.bincount(query_ids[in_span], minlength=num_cells), source_counts
        )
        mask = can_start.any(axis=1) & (
            np.add.reduceat(matches, row_offsets) >= min_words * identity - 1e-6
        )
        return excerpts[mask], can_start[mask], can_end[mask]

    def have_enough_in_common(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Flag the spans with enough previously seen n-grams to contain a passage."""
        seen_counts = counts_to_offsets(self._ends.users_before > 0)
        ngram_ends = np.maximum(ends - self._ends.width + 1, starts)
        is_candidate = (
            seen_counts[ngram_ends] - seen_counts[starts] >= self._rules.min_ends
        )
        is_candidate &= ends - starts >= self._rules.min_words
        indices = np.flatnonzero(is_candidate)
        for offset in range(0, len(indices), _STRETCHES_AT_ONCE):
            batch = indices[offset : offset + _STRETCHES_AT_ONCE]
            is_candidate[batch] = self._lie_close(
                seen_counts, starts[batch], ends[batch]
            )
        return is_candidate

    def _lie_close(
        self, seen_counts: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Flag the spans with a long enough subspan whose unseen n-grams fit the edit budget.

        `seen_counts` is the cumulative count of previously seen n-grams.
        """
        identity = self._rules.min_identity
        width = self._ends.width
        rate = (1 - identity) * max(width, (width - 1) / identity) if identity else 1
        sizes = ends - starts - self._rules.min_words + 1
        window_starts = concat_ranges(starts, sizes)
        offsets = counts_to_offsets(sizes)
        window_ends = window_starts + self._apart + 1
        start_slack, end_slack = (
            seen_counts[i] + (rate - 1) * i for i in (window_starts, window_ends)
        )
        # Shift each span below all previous ones so that a single running minimum works for all.
        shift = offsets_to_row_indices(offsets) * (np.ptp(start_slack) + 1)
        slack = (
            end_slack
            - shift
            - np.minimum.accumulate(start_slack - shift)
            + rate * (width - 1)
        )
        return np.maximum.reduceat(slack, offsets[:-1]) >= -1e-3

    def _sharing_enough(
        self, start: int, end: int, max_entries: int
    ) -> np.ndarray | None:
        """Return the excerpts that may contain `min_ends` query n-grams, or None if too expensive.

        Uses prefix filtering: the longest posting lists are skipped and counted as hits, since a
        source must still appear in some of the others. Excerpts are therefore never returned just
        for sharing a frequent line.
        """
        index, min_hits = self._ends, self._rules.min_ends
        counts = index.users_before[start : end - index.width + 1]
        if not 0 < min_hits <= len(counts):
            return None
        order = np.argsort(counts)
        entries = np.cumsum(counts[order])
        if (min_entries := entries[-min_hits]) > max_entries:
            return None
        probed = order[
            : entries.searchsorted(4 * min_entries + _ENTRIES_PER_CANDIDATE, "right")
        ]
        excerpts, hit_counts = index.earlier_users(start + probed)
        return excerpts[hit_counts >= min_hits - (len(counts) - len(probed))]

    def _aligning(
        self,
        excerpts: np.ndarray,
        start: int,
        can_start: np.ndarray,
        can_end: np.ndarray,
    ) -> Iterator[int]:
        """Yield the excerpts that align well enough with the query between their `_possible_ends`.

        All excerpts share one local alignment matrix, whose cells hold the remaining edit budget.
        The matrix is filled lazily, only as far as needed to yield the next excerpt.
        """
        ids = self._ends.ids
        width = self._ends.width
        rate = 1 - self._rules.min_identity
        sizes = self._offsets[excerpts + 1] - self._offsets[excerpts] - width + 1
        positions = concat_ranges(self._offsets[excerpts], sizes)
        words = self._hashes[positions]
        ngram_ids = ids[positions]
        rows = offsets_to_row_indices(counts_to_offsets(sizes))
        min_distance = self._apart
        # Crossing into the next excerpt costs more than any alignment's edit budget.
        gap_cost = (1 - rate) * np.arange(len(positions)) + rows * (
            can_start.shape[1] + min_distance + width
        )
        slack = np.full(len(positions), -np.inf)
        is_aligned = np.zeros(len(excerpts) + 1, bool)
        num_yielded = 0
        start_masks = {
            start + i: can_start[:, i] for i in np.flatnonzero(can_start.any(axis=0))
        }
        end_masks = {
            start + min_distance + i: can_end[:, i]
            for i in np.flatnonzero(can_end.any(axis=0))
        }
        for pos in range(min(start_masks), max(end_masks) + 1):
            if pos in start_masks:
                np.maximum(
                    slack,
                    0,
                    out=slack,
                    where=start_masks[pos][rows] & (ngram_ids == ids[pos]),
                )
            slack = np.maximum.accumulate(slack + gap_cost) - gap_cost
            if pos in end_masks:
                is_end = end_masks[pos][rows] & (ngram_ids == ids[pos])
                is_aligned[rows[is_end & (slack >= -rate * width - 1e-6)]] = True
                while is_aligned[num_yielded]:
                    yield excerpts[num_yielded]
                    num_yielded += 1
            slack[1:] = np.maximum(
                slack[1:], slack[:-1] + (words[:-1] == self._hashes[pos])
            )
            slack += rate - 1
        yield from excerpts[num_yielded:][is_aligned[num_yielded:-1]]

    def sources(
        self, start: int, end: int, first: int, last: int, before: int
    ) -> Iterator[int]:
        """Yield candidate sources for a passage within [start, end) that overlaps [first, last].

        Only excerpts with an index below `before` are considered.
        """
        if end - start < self._rules.min_words:
            return
        prefiltered = self._sharing_enough(start, end, 16 * _ENTRIES_PER_CANDIDATE)
        if prefiltered is not None and not (prefiltered < before).any():
            return

        def find_endpoints(
            hits: np.ndarray, bigram_hits: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            can_start, can_end = self._possible_ends(hits, bigram_hits)
            can_start[:, last - start + 1 :] = False
            can_end[:, : max(first - start - self._apart, 0)] = False
            return can_start, can_end

        ngrams, bigrams = self._ends, self._links
        counts, bigram_counts = (
            index.users_before[start : end - index.width + 1]
            for index in (ngrams, bigrams)
        )
        can_start, can_end = find_endpoints(counts[None] > 0, bigram_counts[None] > 0)
        if not (can_start.any() and can_end.any()):
            return
        # For any split point, a passage starts before it or ends at least `min_words` after it.
        start_costs = counts[: can_start.size] * can_start[0]
        end_costs = counts[self._apart :] * can_end[0]
        split = np.argmin(counts_to_offsets(start_costs) - counts_to_offsets(end_costs))
        positions = np.arange(start, start + can_start.size)
        positions[split:] += self._apart
        positions = positions[np.append(start_costs[:split], end_costs[split:]) > 0]
        has_repeats = len(set(ngrams.ids[start : start + len(counts)].tolist())) < len(
            counts
        )
        if has_repeats:
            positions = positions[
                np.unique(ngrams.ids[positions], return_index=True)[1]
            ]
        candidates, _ = ngrams.earlier_users(positions)
        candidates = candidates[candidates < before]
        if prefiltered is None:
            prefiltered = self._sharing_enough(
                start, end, len(candidates) * _ENTRIES_PER_CANDIDATE
            )
        if prefiltered is not None:
            candidates = np.intersect1d(candidates, prefiltered, assume_unique=True)
        for batch in _iter_growing_batches(candidates, _CANDIDATES_AT_ONCE // 8):
            hits = ngrams.held_by(batch, start, end)
            if not (mask := hits.sum(axis=1) >= self._rules.min_ends).any():
                continue
            batch = batch[mask]
            can_start, can_end = find_endpoints(
                hits[mask], bigrams.held_by(batch, start, end)
            )
            if not (mask := can_start.any(axis=1) & can_end.any(axis=1)).any():
                continue
            batch, can_start, can_end = self._narrowed_by_words(
                batch[mask], self._hashes[start:end], can_start[mask], can_end[mask]
            )
            # Repetitive text passes every count filter and would yield dozens of chains per source.
            if has_repeats:
                for rows in _iter_growing_batches(np.arange(len(batch)), 2):
                    yield from self._aligning(
                        batch[rows], start, can_start[rows], can_end[rows]
                    )
            else:
                yield from batch


def _build_chains(
    seeds: list[Anchor], places: np.ndarray, first_uses: np.ndarray, rules: PassageRules
) -> Iterable[list[Anchor]]:
    """Chain the query's (position, first occurrence) `seeds` with a source's seeds at `places`."""
    (positions, keys), order = np.array(seeds).T, np.argsort(first_uses)
    starts, ends = (
        first_uses[order].searchsorted(keys, side) for side in ("left", "right")
    )
    query_pos = np.repeat(positions, ends - starts)
    source_pos = places[order[concat_ranges(starts, ends - starts)]]
    if len(query_pos) > _CROWDED_ANCHORS * len(seeds):
        return dense_collinear_chains(query_pos, source_pos, rules.gap_words)
    return collinear_chains(
        list(zip(query_pos.tolist(), source_pos.tolist())), rules.gap_words
    )


def _hashes_by_source(excerpts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes, salted to match only within the same `source`, and their offsets."""
    parts = [
        word_hashes(batch["excerpt"])
        for batch in slice_batches(excerpts.to_batches(), "excerpt")
    ]
    hashes = np.concatenate([hashes for hashes, _ in parts])
    sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
    hashes ^= np.repeat(excerpts["salt"].to_numpy().view(np.uint64), sizes)
    return hashes, counts_to_offsets(sizes)


def find_excerpt_passages(excerpts: pa.Table, rules: PassageRules) -> Iterator[dict]:
    """Yield the `document` and `passage` of each duplicate among excerpts of the same source.

    An `excerpt` begins at word `start` of its `document`, and `salt` is a hash of its source.
    `ours` holds the anchor positions in the excerpt in ascending order, `theirs` holds their first
    occurrences in the source, and `is_open` flags the unresolved anchors to search.
    """
    excerpts = excerpts.sort_by(
        [(name, "ascending") for name in ("salt", "document", "start")]
    )
    hashes, offsets = _hashes_by_source(excerpts)
    documents = excerpts["document"].to_numpy()
    excerpt_starts = excerpts["start"].to_numpy()
    columns = [
        excerpts[name].combine_chunks() for name in ("ours", "theirs", "is_open")
    ]
    anchor_pos, first_uses, is_unresolved = (
        col.flatten().to_numpy(zero_copy_only=False) for col in columns
    )
    bounds = counts_to_offsets(columns[0].value_lengths().to_numpy())
    unresolved = np.flatnonzero(is_unresolved)
    if not len(unresolved):
        return

    def get_anchors(indices: np.ndarray) -> list[Anchor]:
        return list(zip(anchor_pos[indices].tolist(), first_uses[indices].tolist()))

    rows = offsets_to_row_indices(bounds)[unresolved]
    is_boundary = (np.diff(rows) > 0) | (
        np.diff(anchor_pos[unresolved]) > 2 * rules.seed_words
    )
    run_bounds = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
    rows, positions = rows[run_bounds[:-1]], offsets[rows] + anchor_pos[unresolved]
    starts = np.maximum(positions[run_bounds[:-1]] - rules.reach, offsets[rows])
    ends = np.minimum(positions[run_bounds[1:] - 1] + rules.reach, offsets[rows + 1])
    index = _ExcerptIndex(hashes, offsets, rules)
    all_covered = np.zeros(len(hashes), bool)
    _, doc_offsets = run_length_encode(documents)
    doc_first_row = doc_offsets[offsets_to_row_indices(doc_offsets)]
    for i in np.flatnonzero(index.have_enough_in_common(starts, ends)):
        row, run = rows[i], get_anchors(unresolved[run_bounds[i] : run_bounds[i + 1]])
        row_start, row_end = offsets[row : row + 2].tolist()
        covered = all_covered[row_start:row_end]
        if not (run := [seed for seed in run if not covered[seed[0]]]):
            continue
        first = row_start + run[0][0]
        last = row_start + run[-1][0]
        start = max(first - rules.reach, row_start)
        end = min(last + rules.reach, row_end)
        for source_row in index.sources(start, end, first, last, doc_first_row[row]):
            sequences = [
                hashes[offsets[j] : offsets[j + 1]].tolist() for j in (row, source_row)
            ]
            source_slice = slice(*bounds[source_row : source_row + 2])
            for chain in _build_chains(
                run, anchor_pos[source_slice], first_uses[source_slice], rules
            ):
                if all(covered[position] for position, _ in chain):
                    continue
                for alignment in align_chain(*sequences, chain, rules):
                    covered[alignment.start : alignment.end - rules.seed_words + 1] = (
                        True
                    )
                    query_span = (pos + excerpt_starts[row] for pos in alignment[:2])
                    source_span = (
                        pos + excerpt_starts[source_row] for pos in alignment[2:4]
                    )
                    passage = (
                        *query_span,
                        documents[source_row],
                        *source_span,
                        alignment.identity,
                    )
                    yield {"document": documents[row], "passage": passage}
                if all(covered[position] for position, _ in run):
                    break
            if not (run := [seed for seed in run if not covered[seed[0]]]):
                break
