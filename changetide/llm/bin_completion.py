"""Bin completion (Korf, 2002 and 2003): branch-and-bound bin packing of the lengths within one task.

Each search node takes the largest remaining item and branches on the undominated completions of its
bin, fullest first. A branch is pruned once it wastes too much capacity to improve on the incumbent.
Incumbents come from best-fit decreasing, run first on all items and then periodically on the remaining
ones, so the search can stop at any time and is never worse than best-fit decreasing.

Sets of lengths and of sums are integer bitsets, where bit ``n`` represents the value ``n``.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

Bin = tuple[int, ...]

MIN_COMPLETIONS = 20_000
# Limit backtracking to the most recent bins to bound the memory held by open branches.
MAX_OPEN_BRANCHES = 128


def pack_lengths(
    lengths: Sequence[int], capacity: int, completions_per_item: int = 1
) -> list[Bin]:
    """Pack lengths between 1 and ``capacity`` into bins.

    The search stops once the packing is proven optimal, or after evaluating ``MIN_COMPLETIONS``
    completions plus ``completions_per_item`` per item. Every item is packed in either case.
    """
    return _BinCompletionSearch(
        lengths, capacity, MIN_COMPLETIONS + completions_per_item * len(lengths)
    ).run()


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Put each length, largest first, into the fullest bin that has room for it."""
    bins_by_residual: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    residual_bits = 0
    for length in sorted(lengths, reverse=True):
        if feasible_bits := residual_bits >> length:
            residual = length + (feasible_bits & -feasible_bits).bit_length() - 1
            items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_bits ^= 1 << residual
        else:
            residual, items = capacity, []
        items.append(length)
        bins_by_residual[residual - length].append(items)
        residual_bits |= 1 << (residual - length)
    return [tuple(items) for bins in bins_by_residual for items in bins]


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including space beside large items that smaller ones cannot fill."""
    counts = Counter(lengths)
    waste_deltas = (
        residual * (counts[capacity - residual] - counts[residual])
        for residual in range((capacity + 1) // 2)
    )
    return -(-(sum(lengths) + max(accumulate(waste_deltas))) // capacity)


class _RemainingItems:
    """Multiset of the lengths not yet assigned to a bin."""

    def __init__(self, lengths: Iterable[int], capacity: int):
        self.capacity = capacity
        self.counts = [0] * (capacity + 1)
        self.size = self.present = self.mirrored = 0
        self.put(lengths)

    def put(self, lengths: Iterable[int]) -> None:
        for length in lengths:
            if not self.counts[length]:
                self._toggle(length)
            self.counts[length] += 1
            self.size += 1

    def take(self, lengths: Iterable[int]) -> None:
        for length in lengths:
            self.counts[length] -= 1
            self.size -= 1
            if not self.counts[length]:
                self._toggle(length)

    def lengths(self) -> list[int]:
        return [
            length
            for length in _iter_bits_descending(self.present)
            for _ in range(self.counts[length])
        ]

    def _toggle(self, length: int) -> None:
        self.present ^= 1 << length
        self.mirrored ^= 1 << (self.capacity - length)


class _BinCompletionSearch:
    def __init__(self, lengths: Sequence[int], capacity: int, budget: int):
        self.lengths = lengths
        self.capacity = capacity
        self.budget = budget
        self.stock = _RemainingItems(lengths, capacity)

    def run(self) -> list[Bin]:
        remaining = self.stock
        capacity = self.capacity
        total = sum(self.lengths)
        incumbent = best_fit_decreasing(self.lengths, capacity)
        lower_bound = bin_count_lower_bound(self.lengths, capacity)
        path: list[Bin] = []
        waste, refit_threshold = 0, remaining.size // 2
        branches = deque([self._branch()] if remaining.size else [], MAX_OPEN_BRANCHES)
        while branches and len(incumbent) > lower_bound and self.budget > 0:
            largest, completions = branches[-1]
            completion = next(completions, None)
            allowed_waste = (len(incumbent) - 1) * capacity - total - waste
            if (
                completion is None
                or capacity - largest - sum(completion) > allowed_waste
            ):
                branches.pop()
                remaining.put([largest])
            else:
                remaining.take(completion)
                path.append((largest, *completion))
                waste += capacity - sum(path[-1])
                if remaining.size <= refit_threshold:
                    incumbent = min(
                        incumbent,
                        path + best_fit_decreasing(remaining.lengths(), capacity),
                        key=len,
                    )
                    refit_threshold = remaining.size // 2
                if remaining.size:
                    branches.append(self._branch())
                    continue
            if branches:
                waste -= capacity - sum(path[-1])
                remaining.put(path.pop()[1:])
        return incumbent

    def _branch(self) -> tuple[int, Iterator[Bin]]:
        """Open a bin with the largest item. Restore ``stock`` to this state before requesting each completion."""
        largest = self.stock.present.bit_length() - 1
        self.stock.take([largest])
        return largest, self._completions(self.capacity - largest)

    def _completions(self, residual: int) -> Iterator[Bin]:
        """Yield undominated completions for ``residual`` capacity, fullest first, preferring larger items on ties."""
        remaining = self.stock
        residual_mask = (2 << residual) - 1
        self.budget -= 1
        if remaining.counts[residual]:
            yield (residual,)
            return
        for smaller in _iter_bits_descending(
            remaining.present
            & (remaining.mirrored >> (self.capacity - residual))
            & ((2 << residual // 2) - 1)
        ):
            if 2 * smaller < residual or remaining.counts[smaller] > 1:
                yield residual - smaller, smaller

        lengths = list(_iter_bits_descending(remaining.present & residual_mask))
        sums = [1]
        for length in lengths:
            reachable = sums[-1]
            for _ in range(min(remaining.counts[length], residual // length)):
                reachable |= reachable << length
            sums.append(reachable & residual_mask)
        for target in _iter_bits_descending(sums[-1]):
            for subset in self._subsets(target, lengths, sums, len(lengths)):
                self.budget -= 1
                if self.budget <= 0:
                    return
                already_yielded = target == residual and len(subset) == 2
                if not already_yielded and not self._is_dominated(
                    subset, residual - target
                ):
                    yield subset

    def _subsets(
        self, target: int, lengths: list[int], sums: list[int], end: int
    ) -> Iterator[Bin]:
        """Yield multisets of ``lengths[:end]`` summing to ``target``; ``sums[i]`` has the sums of ``lengths[:i]``."""
        if not target:
            yield ()
            return
        for index in range(end):
            length = lengths[index]
            if sums[index + 1] >> target & 1:
                for copies in range(
                    1, min(self.stock.counts[length], target // length) + 1
                ):
                    if sums[index] >> (target - copies * length) & 1:
                        for larger_items in self._subsets(
                            target - copies * length, lengths, sums, index
                        ):
                            yield larger_items + (length,) * copies

    def _is_dominated(self, subset: Bin, slack: int) -> bool:
        """Return whether an unused item could be added to ``subset``, or replace one or more smaller items in it."""
        single_item_sums = multi_item_sums = 0
        for length in subset:
            multi_item_sums |= (single_item_sums | multi_item_sums) << length
            single_item_sums |= 1 << length
        self.stock.take(subset)
        unused_bits = self.stock.present
        self.stock.put(subset)
        return bool(
            unused_bits
            & (
                _dilate_bitset(multi_item_sums, slack + 1)
                | _dilate_bitset((single_item_sums | 1) << 1, slack)
            )
        )


def _dilate_bitset(bitset: int, width: int) -> int:
    """Expand each set bit ``n`` to cover the range ``[n, n + width)``."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        bitset |= bitset << step
        covered += step
    return bitset if width else 0


def _iter_bits_descending(bitset: int) -> Iterator[int]:
    while bitset:
        highest_bit = bitset.bit_length() - 1
        bitset ^= 1 << highest_bit
        yield highest_bit
