"""Bin packing for a single pool of items: best-fit decreasing followed by local search."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

Bin = list[int]
Bundle = tuple[int, ...]


def pack_best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items largest first into the best-fitting bin; return bins of indexes into ``sizes``."""
    bins = []
    bins_by_gap = defaultdict(list)
    gap_mask = 0
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        # Bit n of `gap_mask` is set if some bin has a gap (remaining capacity) of n.
        if fit_mask := gap_mask >> sizes[item]:
            gap = sizes[item] + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_gap[gap].pop()
            gap_mask ^= (not bins_by_gap[gap]) << gap
        else:
            gap = capacity
            bins.append(target_bin := [])
        target_bin.append(item)
        bins_by_gap[gap - sizes[item]].append(target_bin)
        gap_mask |= 1 << gap - sizes[item]
    return bins


def improve_packing(
    bins: Sequence[Bin], sizes: Sequence[int], capacity: int
) -> list[Bin]:
    """Exchange items between underfull bins while the sum of squared bin loads increases.

    A bin trades up to two of its items for one or two items of greater total weight from an emptier
    bin: a move, a one-for-one or a two-for-one swap. This concentrates free space in a few bins,
    and empty bins are dropped. The objective is bounded, so the search terminates.
    """
    bins = [list(items) for items in bins]
    while _ExchangePass(bins, sizes, capacity).run():
        bins = [items for items in bins if items]
    return bins


class _ExchangePass:
    """A local search pass that fills each underfull bin, fullest first, from unprocessed bins."""

    def __init__(self, bins: list[Bin], sizes: Sequence[int], capacity: int) -> None:
        self._sizes, self._capacity = sizes, capacity
        self._waiting = sorted(filter(self._gap, bins), key=self._gap, reverse=True)
        # Candidate bundles from unprocessed bins, keyed by weight and then by bin index.
        # `_weights` is a bitmask of the available weights.
        self._offers: dict[int, dict[int, Bundle]] = defaultdict(dict)
        self._weights = 0
        for bin_index in range(len(self._waiting)):
            self._offer(bin_index)

    def run(self) -> bool:
        changed = False
        for bin_index in reversed(range(len(self._waiting))):
            self._withdraw(bin_index)
            while self._waiting[bin_index] and self._exchange(self._waiting[bin_index]):
                changed = True
        return changed

    def _exchange(self, target_bin: Bin) -> bool:
        gap, candidates = self._gap(target_bin), []
        for weight, bundle in ({0: ()} | self._bundles(target_bin)).items():
            if gain := (self._weights >> weight + 1 & (1 << gap) - 1).bit_length():
                candidates.append((gain, -weight, bundle))
        for gain, neg_weight, outgoing in sorted(candidates, reverse=True):
            bin_index = min(offers := self._offers[gain - neg_weight])
            source_bin, incoming = self._waiting[bin_index], offers[bin_index]
            # The target may have lost items earlier; it must end up fuller than the source was.
            if gap - gain < self._gap(source_bin):
                self._withdraw(bin_index)
                target_bin[:] = [
                    item for item in target_bin if item not in outgoing
                ] + list(incoming)
                source_bin[:] = [
                    item for item in source_bin if item not in incoming
                ] + list(outgoing)
                self._offer(bin_index)
                return True
        return False

    def _gap(self, items: Bin) -> int:
        return self._capacity - sum(map(self._sizes.__getitem__, items))

    def _bundles(self, items: Bin) -> dict[int, Bundle]:
        """Map each weight obtainable from one or two of the bin's items to such a bundle."""
        sizes = self._sizes
        singles = {sizes[item]: (item,) for item in items}
        # Two items of each size are enough to cover every possible pair weight.
        first_per_size = {sizes[item]: item for item in reversed(items)}.values()
        pairs = combinations(
            {*first_per_size, *(item for item, in singles.values())}, 2
        )
        return {
            sizes[left] + sizes[right]: (left, right) for left, right in pairs
        } | singles

    def _offer(self, bin_index: int) -> None:
        for weight, bundle in self._bundles(self._waiting[bin_index]).items():
            self._offers[weight][bin_index] = bundle
            self._weights |= 1 << weight

    def _withdraw(self, bin_index: int) -> None:
        for weight in self._bundles(self._waiting[bin_index]):
            del self._offers[weight][bin_index]
            self._weights ^= (not self._offers[weight]) << weight
