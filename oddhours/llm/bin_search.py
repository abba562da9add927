"""Best-fit decreasing bin packing, refined by a local search that swaps items between underfull bins.

A swap is accepted if it increases the sum of squared bin loads, that is, if it increases the larger of the two
loads. This concentrates free space in a few bins until they are empty. Bins are lists of item lengths.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the bin where it leaves the least free space."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for length in sorted(lengths, reverse=True):
        # Bit r of `free_space_mask` is set while some bin has exactly r units free.
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            items = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, items = capacity, []
            bins.append(items)
        items.append(length)
        bins_by_free_space[free_space - length].append(items)
        free_space_mask |= 1 << (free_space - length)
    return bins


def _bundles(items: list[int]) -> dict[int, tuple[int, ...]]:
    """Map each total length achievable with one or two items to a bundle of items with that total."""
    return {a + b: (a, b) for a, b in combinations(items, 2)} | {
        item: (item,) for item in items
    }


class _SwapCandidateIndex:
    """Index of the item bundles that can be swapped out of underfull bins, keyed by total length."""

    def __init__(self, bins: list[list[int]], capacity: int) -> None:
        self._bins = bins
        self._capacity = capacity
        self._fills = list(map(sum, bins))
        self._bundles = {}
        self._givers = defaultdict(set)
        self._totals = 0
        for bin_id in range(len(bins)):
            self._enter(bin_id)

    def underfull(self) -> list[int]:
        """Return the indices of bins that are neither full nor empty, fullest first."""
        return sorted(self._bundles, key=lambda bin_id: (-self._fills[bin_id], bin_id))

    def _enter(self, bin_id: int) -> None:
        if 0 < self._fills[bin_id] < self._capacity:
            self._bundles[bin_id] = _bundles(self._bins[bin_id])
            for total in self._bundles[bin_id]:
                self._givers[total].add(bin_id)
                self._totals |= 1 << total

    def _leave(self, bin_id: int) -> None:
        for total in self._bundles.pop(bin_id):
            self._givers[total].remove(bin_id)
            if not self._givers[total]:
                self._totals ^= 1 << total

    def _exchanges(self, target: int) -> Iterator[tuple[int, int, int]]:
        """Yield the best (gain, outgoing length, source bin) for each bundle of `target`, including the empty one."""
        load = self._fills[target]
        for out_length in (0, *self._bundles[target]):
            gain_mask = self._totals >> (out_length + 1) & (
                (1 << (self._capacity - load)) - 1
            )
            while gain := gain_mask.bit_length():
                source = min(
                    self._givers[out_length + gain] - {target},
                    key=self._fills.__getitem__,
                    default=None,
                )
                if source is not None and self._fills[source] < load + gain:
                    yield gain, out_length, source
                    break
                gain_mask ^= 1 << (gain - 1)

    def top_up(self, target: int) -> bool:
        """Apply the swap that most increases the target bin's load, and return whether one was found."""
        best_swap = (
            max(self._exchanges(target), default=None)
            if target in self._bundles
            else None
        )
        if best_swap is None:
            return False
        gain, out_length, source = best_swap
        outgoing = self._bundles[target].get(out_length, ())
        incoming = self._bundles[source][out_length + gain]
        for bin_id, removed, added in (
            (target, outgoing, incoming),
            (source, incoming, outgoing),
        ):
            self._leave(bin_id)
            for item in removed:
                self._bins[bin_id].remove(item)
            self._bins[bin_id].extend(added)
            self._fills[bin_id] += sum(added) - sum(removed)
            self._enter(bin_id)
        return True


def exchange_items(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Move or swap one or two items at a time, until no swap helps or the bin count reaches its lower bound."""
    bins = [list(items) for items in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    swap_index = _SwapCandidateIndex(bins, capacity)
    changed = True
    while changed and sum(map(bool, bins)) > min_bins:
        changed = False
        for target in swap_index.underfull():
            while swap_index.top_up(target):
                changed = True
    return [items for items in bins if items]
