"""Find similar pairs among the sets of one tile using the PPJoin+ filters (Xiao, Wang, Lin and Yu, 2008).

With every set in the same rarest-first order, two similar sets must share an element in their prefixes. Candidate
pairs then go through a length filter (set sizes), a positional filter (elements remaining from the shared one) and a
suffix filter (how the suffixes partition around a few probes). The filters never prune a similar pair. The remaining
candidates are verified by computing their exact overlap.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SUFFIX_DEPTH = 2

_WORDS_PER_BATCH = 1 << 20


class Candidates(NamedTuple):
    """Candidate pairs of sets, each stored as the indices of the two cells that hold its first common element."""

    left: np.ndarray
    right: np.ndarray

    def where(self, mask: np.ndarray) -> "Candidates":
        """Return the pairs selected by ``mask``."""
        return Candidates(self.left[mask], self.right[mask])


class RankedSets:
    """Sets whose elements are ranked by ascending frequency across the sets.

    A cell is one element of one set, and cells are sorted by set, then by rank. Elements unique to one set would sort
    first and can never match, so they count towards the set's size but are not stored as cells.
    """

    def __init__(self, sets: pa.ListArray, min_percent: int):
        self._percent = min_percent
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        _, element_ids, frequencies = np.unique(
            sets.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        self._n_ranks = max(int(np.count_nonzero(frequencies > 1)), 1)
        ranks = np.empty(len(frequencies), np.int64)
        ranks[np.argsort(frequencies, kind="stable")] = np.arange(
            len(ranks)
        ) - np.count_nonzero(frequencies == 1)
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        ranks = ranks[element_ids]
        self._cells = np.sort((set_ids * self._n_ranks + ranks)[ranks >= 0])
        self.owners, self._ranks = np.divmod(self._cells, self._n_ranks)
        self._ends = np.cumsum(np.bincount(self.owners, minlength=len(sets)))[
            self.owners
        ]

    def similar_pairs(
        self, is_left: np.ndarray, is_right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each similar pair's left and right set indices and overlap. Sets on both sides are paired once."""
        pairs = self.sharing_a_prefix(is_left, is_right)
        for predicate in (
            self.passes_length_filter,
            self.passes_positional_filter,
            self.passes_suffix_filter,
        ):
            pairs = pairs.where(predicate(pairs))
        overlaps = self.overlaps(pairs)
        is_similar = overlaps >= self._least_overlap(pairs)
        return (
            self.owners[pairs.left[is_similar]],
            self.owners[pairs.right[is_similar]],
            overlaps[is_similar],
        )

    def sharing_a_prefix(self, is_left: np.ndarray, is_right: np.ndarray) -> Candidates:
        """Join the prefixes on their elements, emitting each pair only once, at its first common element."""
        remaining = self._ends - np.arange(len(self._cells))
        prefix_cells = np.flatnonzero(
            100 * remaining >= self._percent * self.sizes[self.owners]
        )
        distinct_ranks, terms = np.unique(
            self._ranks[prefix_cells], return_inverse=True
        )
        set_ids = self.owners[prefix_cells]
        is_probe = is_left[set_ids]
        is_indexed = is_right[set_ids]
        postings = _pack_bit_matrix(
            terms[is_indexed], set_ids[is_indexed], len(distinct_ranks), len(self.sizes)
        )

        # Prefix OR scan: each probe cell accumulates the sets its own set has matched so far, doubling the stride.
        matches = postings[terms[is_probe]]
        probe_sets = set_ids[is_probe]
        stride = 1
        while len(
            previous := np.flatnonzero(probe_sets[stride:] == probe_sets[:-stride])
        ):
            matches[previous + stride] |= matches[previous]
            stride *= 2
        previous = np.flatnonzero(probe_sets[1:] == probe_sets[:-1])
        matches[previous + 1] ^= matches[previous]

        probes, matched_sets = _unpack_bit_matrix(matches)
        is_canonical = (probe_sets[probes] < matched_sets) | ~(
            is_right[probe_sets[probes]] & is_left[matched_sets]
        )
        cells = prefix_cells[is_probe][probes[is_canonical]]
        return Candidates(
            cells, self._place_of(matched_sets[is_canonical], self._ranks[cells])
        )

    def passes_length_filter(self, pairs: Candidates) -> np.ndarray:
        """Check whether each pair would meet the threshold if the smaller set were a subset of the larger."""
        sizes = (
            self.sizes[self.owners[pairs.left]],
            self.sizes[self.owners[pairs.right]],
        )
        return 100 * np.minimum(*sizes) >= self._percent * np.maximum(*sizes)

    def passes_positional_filter(self, pairs: Candidates) -> np.ndarray:
        """Check whether both sets have enough elements remaining, starting at their first common element."""
        return np.minimum(
            *(self._ends[cells] - cells for cells in pairs)
        ) >= self._least_overlap(pairs)

    def passes_suffix_filter(self, pairs: Candidates) -> np.ndarray:
        """Check whether enough overlap is possible when both suffixes are recursively split at the right's median."""
        last = len(self._cells) - 1

        def max_overlap(
            left_start, left_end, right_start, right_end, depth: int
        ) -> np.ndarray:
            if not depth:
                return np.minimum(left_end - left_start, right_end - right_start)
            middle = (right_start + right_end) // 2
            probe = self._ranks[np.minimum(middle, last)]
            split = np.clip(
                self._place_of(self.owners[pairs.left], probe), left_start, left_end
            )
            found = (
                (middle < right_end)
                & (split < left_end)
                & (self._ranks[np.minimum(split, last)] == probe)
            )
            below = max_overlap(left_start, split, right_start, middle, depth - 1)
            above = max_overlap(
                split + found,
                left_end,
                np.minimum(middle + 1, right_end),
                right_end,
                depth - 1,
            )
            return below + found + above

        suffixes = (
            pairs.left + 1,
            self._ends[pairs.left],
            pairs.right + 1,
            self._ends[pairs.right],
        )
        return 1 + max_overlap(*suffixes, SUFFIX_DEPTH) >= self._least_overlap(pairs)

    def overlaps(self, pairs: Candidates) -> np.ndarray:
        """Return the exact intersection size of each pair."""
        bitsets = _pack_bit_matrix(
            self.owners, self._ranks, len(self.sizes), self._n_ranks
        )
        overlaps = np.zeros(len(pairs.left), np.int64)
        batch_size = max(_WORDS_PER_BATCH // bitsets.shape[1], 1)
        for start in range(0, len(overlaps), batch_size):
            left, right = (
                self.owners[cells[start : start + batch_size]] for cells in pairs
            )
            overlaps[start : start + batch_size] = np.bitwise_count(
                bitsets[left] & bitsets[right]
            ).sum(axis=1)
        return overlaps

    def _least_overlap(self, pairs: Candidates) -> np.ndarray:
        total_sizes = (
            self.sizes[self.owners[pairs.left]] + self.sizes[self.owners[pairs.right]]
        )
        return -(-self._percent * total_sizes // (100 + self._percent))

    def _place_of(self, set_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._cells, set_ids * self._n_ranks + ranks)


def _pack_bit_matrix(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int
) -> np.ndarray:
    """Build a bit matrix packed into 64-bit words, with bits set at the given coordinates, which must be distinct."""
    n_words = -(-n_columns // 64)
    words = np.zeros(n_rows * n_words, "<u8")
    np.add.at(
        words,
        rows * n_words + columns // 64,
        np.uint64(1) << (columns % 64).astype(np.uint64),
    )
    return words.reshape(n_rows, n_words)


def _unpack_bit_matrix(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the set bits; the inverse of ``_pack_bit_matrix``."""
    octets = words.view(np.uint8)
    rows, byte_offsets = np.nonzero(octets)
    indices, bit_offsets = np.nonzero(
        np.unpackbits(octets[rows, byte_offsets][:, None], axis=1, bitorder="little")
    )
    return rows[indices], 8 * byte_offsets[indices] + bit_offsets
