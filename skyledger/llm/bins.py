"""Bin packing within one task: best-fit decreasing, then an exchange-based local search.

A bin is a list of item indices. The search increases the sum of squared bin loads, which favours a
mix of full and empty bins over half-full ones (Loh, Golden and Wasil, "Solving the one-dimensional
bin packing problem with a weight annealing heuristic", 2008).
"""

import random
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

Bin = list[int]
Bundle = tuple[int, ...]

# Stop improving after this many consecutive passes that do not empty a bin.
_MAX_STALLED_ROUNDS = 3
_OPENED_PER_UNDERFULL = 3


class _SizeIndex:
    """Values bucketed by integer size, with a bitmask to find the nearest non-empty bucket fast."""

    def __init__(self):
        self._things = defaultdict(list)
        self._in_use = 0

    def put(self, size: int, value) -> None:
        self._things[size].append(value)
        self._in_use |= 1 << size

    def take(self, size: int):
        if len(self._things[size]) == 1:
            self._in_use ^= 1 << size
        return self._things[size].pop()

    def least_from(self, size: int) -> int | None:
        upper_bits = self._in_use >> size
        return (
            size + (upper_bits & -upper_bits).bit_length() - 1 if upper_bits else None
        )

    def greatest_up_to(self, size: int) -> int:
        return (self._in_use & ((2 << size) - 1)).bit_length() - 1


def best_fit(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin it fits in (best-fit decreasing)."""
    bins, by_free_space = [], _SizeIndex()
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        free_space = by_free_space.least_from(lengths[item])
        if free_space is None:
            free_space, target = capacity, []
            bins.append(target)
        else:
            target = by_free_space.take(free_space)
        target.append(item)
        by_free_space.put(free_space - lengths[item], target)
    return bins


def local_search(bins: list[Bin], lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Improve a packing, perturbing it at local optima for as long as that reduces the bin count.

    Bins of equal or similar items have no improving exchanges, so their items are shuffled with
    those of some full bins, repacked and improved again. The better packing is kept.
    """
    rng, best = random.Random(0), improve_packing(bins, lengths, capacity)
    while (len(best) - 1) * capacity >= sum(lengths):
        is_full = [
            sum(lengths[item] for item in bin_items) == capacity for bin_items in best
        ]
        order = sorted(
            range(len(best)), key=lambda bin_idx: (is_full[bin_idx], rng.random())
        )
        n_opened = is_full.count(False) * _OPENED_PER_UNDERFULL
        to_repack = [item for bin_idx in order[:n_opened] for item in best[bin_idx]]
        rng.shuffle(to_repack)
        candidate = improve_packing(
            _next_fit(to_repack, lengths, capacity), lengths, capacity
        )
        candidate += [best[bin_idx] for bin_idx in order[n_opened:]]
        if len(candidate) >= len(best):
            break
        best = candidate
    return best


def improve_packing(
    bins: list[Bin], lengths: Sequence[int], capacity: int
) -> list[Bin]:
    """Repack the items into the same number of bins or fewer, none exceeding ``capacity``."""
    bins = [list(bin_items) for bin_items in bins]
    stalled_rounds = 0
    while (
        stalled_rounds < _MAX_STALLED_ROUNDS
        and _ExchangePass(bins, lengths, capacity).run()
    ):
        non_empty = [bin_items for bin_items in bins if bin_items]
        stalled_rounds = 0 if len(non_empty) < len(bins) else stalled_rounds + 1
        bins = non_empty
    return bins


def _next_fit(items: list[int], lengths: Sequence[int], capacity: int) -> list[Bin]:
    bins, free_space = [], 0
    for item in items:
        if lengths[item] > free_space:
            bins.append([])
            free_space = capacity
        bins[-1].append(item)
        free_space -= lengths[item]
    return bins


class _ExchangePass:
    """One pass that fills each underfull bin, fullest first, from the bins not yet processed.

    A bin takes one or two items from an emptier bin in exchange for up to two items of smaller
    total length. This covers moves, one-for-one and two-for-one exchanges, each of which increases
    the sum of squared bin loads.
    """

    def __init__(self, bins: list[Bin], lengths: Sequence[int], capacity: int):
        self._lengths, self._capacity = lengths, capacity
        self._bins = [
            bin_items for bin_items in bins if self._size(bin_items) < capacity
        ]
        # Lazy invalidation: an index entry is valid only while its bin has the same load here.
        self._donor_fills: dict[int, int] = {}
        self._waiting = _SizeIndex()
        self._offers = _SizeIndex()
        fullest_first = sorted(
            range(len(self._bins)), key=lambda i: -self._size(self._bins[i])
        )
        for bin_idx in fullest_first:
            self._file(bin_idx)

    def run(self) -> bool:
        """Update the bins in place and return whether any changed."""
        changed = False
        while (load := self._waiting.greatest_up_to(self._capacity)) > 0:
            bin_idx = self._waiting.take(load)
            if self._donor_fills.get(bin_idx) == load:
                del self._donor_fills[bin_idx]
                while self._exchange(self._bins[bin_idx]):
                    changed = True
        return changed

    def _exchange(self, target: Bin) -> bool:
        """Apply the exchange that adds the most load to ``target``; return whether one exists."""
        free_space = self._capacity - self._size(target)
        bundles = {0: (), **dict(self._bundles(target))} if free_space else {}
        while bundles:
            gain, size = max(
                (self._offers.greatest_up_to(n + free_space) - n, n) for n in bundles
            )
            if gain <= 0:
                break
            bin_idx, load, incoming = self._offers.take(size + gain)
            if self._donor_fills.get(bin_idx) == load:
                donor, outgoing = self._bins[bin_idx], bundles[size]
                target[:] = [item for item in target if item not in outgoing] + list(
                    incoming
                )
                donor[:] = [item for item in donor if item not in incoming] + list(
                    outgoing
                )
                self._file(bin_idx)
                return True
        return False

    def _file(self, bin_idx: int) -> None:
        self._donor_fills[bin_idx] = load = self._size(self._bins[bin_idx])
        self._waiting.put(load, bin_idx)
        for size, bundle in self._bundles(self._bins[bin_idx]):
            self._offers.put(size, (bin_idx, load, bundle))

    def _bundles(self, items: Bin) -> Iterator[tuple[int, Bundle]]:
        """Return one bundle (a single item or a pair) for each possible total size."""
        by_length = defaultdict(list)
        for item in items:
            by_length[self._lengths[item]].append(item)
        candidates = [item for group in by_length.values() for item in group[:2]]
        bundles = [*combinations(candidates, 2), *combinations(candidates, 1)]
        return iter({self._size(bundle): bundle for bundle in bundles}.items())

    def _size(self, items: Sequence[int]) -> int:
        return sum(map(self._lengths.__getitem__, items))
