"""Bin packing by bin completion (Korf, AAAI 2002), for one bounded group of items in a task."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

BinContents = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[BinContents]:
    """Place each item, largest first, in the fullest bin that has room for it."""
    bins: list[list[int]] = []
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residual_mask = (
        0  # Bit r is set while some bin has a residual capacity of exactly r.
    )
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_mask |= 1 << (residual - size)
    return [tuple(items) for items in bins]


def pack_with_bin_completion(
    sizes: Sequence[int], capacity: int, max_steps: int
) -> list[BinContents]:
    """Pack items of size 1 to `capacity`, minimizing the number of bins by branch and bound.

    The search completes one bin at a time, starting from the largest remaining item. It branches on
    the undominated completions, fullest first, and prunes a branch once its waste rules out beating
    the incumbent, which starts as the best-fit packing. The result is optimal unless the search hits
    more than `max_steps` dead ends; it then returns the incumbent, which still packs every item.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self.capacity = capacity
        self.steps_left = max_steps
        self.total, self.waste = sum(sizes), 0
        self.left = Counter(sizes)
        self.sizes = sorted(self.left, reverse=True)
        self.best = best_fit_decreasing(sizes, capacity)

    def run(self) -> list[BinContents]:
        lower_bound = -(-(self.total + self._unavoidable_waste()) // self.capacity)
        path: list[BinContents] = []
        stack = [self._branches(None)]
        while stack and len(self.best) > lower_bound and self.steps_left > 0:
            if completion := next(stack[-1], None):
                self._move(completion, 1)
                path.append(completion)
                stack.append(self._branches(completion))
                if len(path) * self.capacity == self.total + self.waste:
                    self.best = list(path)
            else:
                self.steps_left -= 1
                stack.pop()
                if path:
                    self._move(path.pop(), -1)
        return self.best

    def _move(self, completion: BinContents, direction: int) -> None:
        self.waste += direction * (self.capacity - sum(completion))
        for size in completion:
            self.left[size] -= direction

    def _spare(self) -> int:
        """Return how much more space a packing can waste and still beat the incumbent."""
        return (len(self.best) - 1) * self.capacity - self.total - self.waste

    def _unavoidable_waste(self) -> int:
        """Return the space beside items over half a bin that smaller items cannot fill even if split."""
        waste = available = 0
        filler_sizes = list(self.sizes)
        for size in self.sizes:
            residual = self.capacity - size
            if residual >= size:
                break
            while filler_sizes and filler_sizes[-1] <= residual:
                filler_size = filler_sizes.pop()
                available += filler_size * self.left[filler_size]
            used = min(available, residual * self.left[size])
            waste += residual * self.left[size] - used
            available -= used
        return waste

    def _branches(self, previous: BinContents | None) -> Iterator[BinContents]:
        """Yield completions for the next bin, trying `previous` first because sizes often repeat."""
        can_reuse_previous = (
            previous
            and self.capacity - sum(previous) <= self._spare()
            and all(self.left[size] >= previous.count(size) for size in set(previous))
        )
        # Restart the enumeration on backtracking, so a deep path keeps no subset-sum tables in memory.
        if first := previous if can_reuse_previous else next(self._fillings(), None):
            yield first
            yield from (
                completion for completion in self._fillings() if completion != first
            )

    def _fillings(self) -> Iterator[BinContents]:
        """Yield the undominated completions that contain the largest item and fit the waste budget."""
        size_counts = {size: self.left[size] for size in self.sizes if self.left[size]}
        if not size_counts or self._unavoidable_waste() > self._spare():
            return
        largest = max(size_counts)
        size_counts[largest] -= 1
        residual = self.capacity - largest
        subsets = _SubsetSums(
            {size: n for size, n in size_counts.items() if n and size <= residual},
            residual,
        )
        for slack in range(residual + 1):
            for subset in subsets.summing_to(residual - slack):
                if slack > self._spare() or self.steps_left <= 0:
                    return
                if subsets.is_dominated(subset, slack):
                    self.steps_left -= 1
                else:
                    yield (largest, *subset)


class _SubsetSums:
    """Subset-sum table over item counts in descending size order. Reachable sums are bitmasks."""

    def __init__(self, size_counts: dict[int, int], max_sum: int) -> None:
        self.stock = list(size_counts.items())
        self.sums_before = [1]
        for size, count in self.stock:
            sums = self.sums_before[-1]
            for _ in range(min(count, max_sum // size)):
                sums |= sums << size
            self.sums_before.append(sums % (2 << max_sum))

    def summing_to(
        self, target: int, num_sizes: int | None = None
    ) -> Iterator[BinContents]:
        """Yield subsets of the `num_sizes` largest sizes that sum to `target`, preferring large items."""
        if target == 0:
            yield ()
        elif self.sums_before[-1] >> target & 1:
            for index, (size, count) in enumerate(self.stock[:num_sizes]):
                for copies in range(1, min(count, target // size) + 1):
                    remainder = target - copies * size
                    if self.sums_before[index] >> remainder & 1:
                        for larger_items in self.summing_to(remainder, index):
                            yield larger_items + (size,) * copies

    def is_dominated(self, subset: BinContents, slack: int) -> bool:
        """Check whether an unused item can be added or swapped in without reducing the bin's load."""
        all_sums, multi_item_sums = 1, 0
        for size in subset:
            multi_item_sums |= (all_sums ^ 1) << size
            all_sums |= all_sums << size
        replacement_mask = multi_item_sums
        for extra in range(1, slack + 1):
            replacement_mask |= all_sums << extra
        return any(
            replacement_mask >> size & 1 and count > subset.count(size)
            for size, count in self.stock
        )
