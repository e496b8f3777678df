"""Best-fit-decreasing packing of lengths into bins, and lower bounds on the bins needed."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class CapacityTree:
    """Open bins by the room left in them; finds the tightest bin for a length in logarithmic time.

    A segment tree over room 0 to ``capacity`` in which each node counts the bins below it.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, room: int, bin_number: int) -> None:
        self.bins[room].append(bin_number)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, bin) of the fullest bin with room for ``length``, if there is one."""
        node = self.leaves + length
        while not self.count[node]:
            while node & 1:  # a right child: what lies to its right hangs on an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last leaf of this level
                return None
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.bins[room].pop()


def best_fit_decreasing(
    lengths: Sequence[int], capacity: int, order: Sequence[int] | None = None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of each length (1 to ``capacity``), and the number of bins.

    The longest come first, equal ones in the order given, and each goes where it leaves the least room.
    ``order`` lists the positions in another order of placement.
    """
    lengths = np.asarray(lengths, np.int64)
    order = np.argsort(-lengths, kind="stable") if order is None else np.asarray(order, np.int64)
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, used = CapacityTree(capacity), 0
    for i in order.tolist():
        length = int(lengths[i])
        room, number = tree.take(length) or (capacity, used)
        used = max(used, number + 1)
        place[i], offset[i] = number, capacity - room
        if room > length:
            tree.put(room - length, number)
    return place, offset, used


def bins_needed(lengths: Sequence[int], capacity: int) -> int:
    """A number of bins that no packing can go below, from two families of dual feasible functions.

    Such a function changes lengths so that whatever fits in a bin still fits. The total of the changed lengths,
    in bins, is then a lower bound. The first family rounds lengths over ``capacity - cut`` up to a whole bin
    and drops those under ``cut``; the second rounds lengths down to whole parts of a bin.
    """
    count = np.bincount(np.asarray(lengths, np.int64), minlength=capacity + 1)
    size = np.arange(capacity + 1)
    number, total = np.cumsum(count), np.cumsum(count * size)
    cut = np.arange(1, capacity // 2 + 1)
    totals = (number[-1] - number[capacity - cut]) * capacity + total[capacity - cut] - total[cut - 1]
    best = int(-(-totals.max(initial=total[-1]) // capacity))
    for parts in range(2, 21):
        whole = size * parts % capacity == 0
        # In units of 1 / (capacity * (parts - 1)) of a bin.
        scaled = np.where(whole, size * (parts - 1), size * parts // capacity * capacity)
        best = max(best, int(-(-(count * scaled).sum() // (capacity * (parts - 1)))))
    return best


def repacked(lengths: Sequence[int], capacity: int, tries: int, seed: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The best of up to ``tries`` more packings in nearly decreasing order, stopping at ``bins_needed``.

    Each try shortens every length by a random share, up to a half at first and all of it in the end, before sorting.
    """
    lengths = np.asarray(lengths, np.int64)
    best, bound = best_fit_decreasing(lengths, capacity), bins_needed(lengths, capacity)
    rng = np.random.default_rng(seed)
    for share in np.linspace(0.5, 1, tries):
        if best[2] <= bound:
            break
        order = np.argsort(-lengths * (1 - share * rng.random(len(lengths))), kind="stable")
        best = min(best, best_fit_decreasing(lengths, capacity, order), key=lambda packing: packing[2])
    return best
