"""Best-fit decreasing bin packing on a histogram of lengths (based on Ding et al., 2024).

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity.
Assigning them in ranges gives the same packing as assigning them individually, in a number of steps
that depends only on the capacity.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class OpenSequences:
    """Sequences indexed by remaining capacity, with a segment tree for best-fit lookups.

    Leaf ``i`` stores ``i`` if any sequence has that much free space, and 0 otherwise. Each internal
    node stores the maximum of its children.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._by_room: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._by_room[free_space].append(sequences)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit ``(free_space, sequences)`` for ``length``, or None if nothing fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._first_leaf
        sequences = self._by_room[free_space].pop()
        self._refresh(free_space)
        return free_space, sequences

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        self._largest[node] = free_space if self._by_room[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


class SlotAssignment(NamedTuple):
    """Assignment of pieces ``first`` to ``stop - 1`` of a given length to sequences.

    Each sequence from ``first_sequence`` on receives ``each`` pieces, starting at ``first_offset``.
    """

    length: int
    first: int
    stop: int
    first_sequence: int
    each: int
    first_offset: int


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[SlotAssignment]:
    """Pack ``histogram[length]`` pieces of each length into sequences numbered from 0."""
    open_sequences = OpenSequences(capacity)
    n_sequences = 0
    for length in sorted(histogram, reverse=True):
        n_assigned = 0
        while n_remaining := histogram[length] - n_assigned:
            if not (best_fit := open_sequences.take_tightest(length)):
                n_new = -(-n_remaining // (capacity // length))
                best_fit = capacity, range(n_sequences, n_sequences + n_new)
                n_sequences += n_new
            free_space, sequences = best_fit
            # A sequence that receives a piece remains the best fit until another no longer fits.
            n_per_sequence = min(free_space // length, n_remaining)
            filled = sequences[: n_remaining // n_per_sequence]
            first = n_assigned
            n_assigned = n_assigned + n_per_sequence * len(filled)
            yield SlotAssignment(
                length,
                first,
                n_assigned,
                filled.start,
                n_per_sequence,
                capacity - free_space,
            )
            open_sequences.add(free_space, sequences[len(filled) :])
            open_sequences.add(free_space - n_per_sequence * length, filled)
