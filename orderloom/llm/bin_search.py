"""Bin packing for one pool of items: best-fit decreasing, followed by local search over underfull bins.

Each exchange moves one item, swaps one for one, or swaps two for one, so that the fuller of two bins
gets fuller. This increases the sum of squared loads, which guarantees termination, and concentrates free
space in the emptiest bins until they can be dropped. Sets of lengths are stored as integer bitmasks, so
checking whether two bins have a valid exchange takes only two bitwise ANDs.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

# Each bin is a list of item indices into the pool.
Bins = list[list[int]]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> Bins:
    """Assign each item, longest first, to the bin with the least free space that fits it."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        feasible_mask = free_space_mask >> lengths[item] << lengths[item]
        if feasible_mask:
            free_space = (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(item)
        bins_by_free_space[free_space - lengths[item]].append(target_bin)
        free_space_mask |= 1 << free_space - lengths[item]
    return bins


def _longer_lengths_mask(lengths: int, max_increase: int) -> int:
    """Return the bitmask of lengths that exceed a length in the ``lengths`` bitmask by 1 to ``max_increase``."""
    mask = lengths << 1 if max_increase else 0
    covered = 1
    while covered < max_increase:
        step = min(covered, max_increase - covered)
        mask = mask | mask << step
        covered = covered + step
    return mask


class _Bin:
    """A bin with bitmasks of the lengths it can donate and the lengths that would increase its load."""

    def __init__(self, items: list[int], lengths: Sequence[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self._hold(items)

    def _hold(self, items: list[int]) -> None:
        items_by_length = defaultdict(list)
        for item in items:
            items_by_length[self.lengths[item]].append(item)
        self.pieces = items
        self.room = self.capacity - sum(
            length * len(group) for length, group in items_by_length.items()
        )
        self.singles = {length: group[:1] for length, group in items_by_length.items()}
        self.pairs = {
            2 * length: group[:2]
            for length, group in items_by_length.items()
            if len(group) > 1
        }
        self.pairs |= {
            a + b: self.singles[a] + self.singles[b]
            for a, b in combinations(self.singles, 2)
        }
        self.single_lengths = sum(1 << length for length in self.singles)
        self.pair_lengths = sum(1 << length for length in self.pairs)
        self.wanted_singles = _longer_lengths_mask(
            1 | self.single_lengths | self.pair_lengths, self.room
        )
        self.wanted_pairs = _longer_lengths_mask(self.single_lengths, self.room)

    def take_from(self, donor: "_Bin") -> None:
        """Apply the exchange with ``donor`` that increases this bin's load the most. A valid exchange must exist."""
        exchanges = []
        for receiver_groups, donor_groups, donor_mask in (
            ({0: []} | self.pairs | self.singles, donor.singles, donor.single_lengths),
            (self.singles, donor.pairs, donor.pair_lengths),
        ):
            for length, outgoing in receiver_groups.items():
                best_length = (
                    donor_mask & (2 << length + self.room) - 1
                ).bit_length() - 1
                if best_length > length:
                    exchanges.append(
                        (best_length - length, outgoing, donor_groups[best_length])
                    )
        _, outgoing, incoming = max(exchanges)
        self._hold([item for item in self.pieces if item not in outgoing] + incoming)
        donor._hold([item for item in donor.pieces if item not in incoming] + outgoing)


def improve_packing(bins: Bins, lengths: Sequence[int], capacity: int) -> Bins:
    """Exchange items until no bin can gain load from an equally or less full bin. Emptied bins are dropped."""
    full_bins, underfull_bins = [], []
    for items in bins:
        if sum(lengths[item] for item in items) == capacity:
            full_bins.append(items)
        else:
            underfull_bins.append(_Bin(items, lengths, capacity))
    improved = True
    while improved:
        improved = False
        underfull_bins.sort(key=lambda bin_: bin_.room, reverse=True)
        for index in reversed(range(len(underfull_bins))):
            receiver = underfull_bins[index]
            for donor in underfull_bins[:index]:
                while (
                    donor.single_lengths & receiver.wanted_singles
                    or donor.pair_lengths & receiver.wanted_pairs
                ) and donor.room >= receiver.room:
                    receiver.take_from(donor)
                    improved = True
                if not receiver.room:
                    break
        full_bins += [bin_.pieces for bin_ in underfull_bins if not bin_.room]
        underfull_bins = [bin_ for bin_ in underfull_bins if bin_.room and bin_.pieces]
    return full_bins + [bin_.pieces for bin_ in underfull_bins]
