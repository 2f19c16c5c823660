"""Plan sequence packing from a histogram of piece lengths.

A plan maps each pattern (the piece lengths packed into one sequence) to the number of sequences using it.
Plan size depends on the sequence capacity, not on the corpus size.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping

type Pattern = tuple[int, ...]

_TRIALS = 16


def plan_sequences(counts: Mapping[int, int], capacity: int) -> dict[Pattern, int]:
    """Return a packing plan that uses every piece exactly once.

    Pieces are processed longest first and matched with complements that fill a sequence to exactly
    `capacity`: single pieces first, then pairs and triples. The remaining pieces are packed by best fit.

    A single-piece complement never increases the sequence count. Pairs and triples can, by consuming
    short pieces that the remaining ones need. The planner therefore tries both balanced-first and
    unbalanced-first orderings, and rolls back the most recent matches when that saves sequences.
    """
    plans = (
        plan
        for order_fn in (iter, reversed)
        for plan in _generate_candidate_plans(counts, capacity, order_fn)
    )
    return dict(min(plans, key=Counter.total))


def _generate_candidate_plans(
    counts: Mapping[int, int], capacity: int, order_fn: Callable
) -> Iterator[Counter]:
    """Yield plans that retain progressively fewer of the exact-fit pairs and triples."""
    pool = _PiecePool(counts)
    single_matches = pool.complete(capacity, pool.singles)
    multi_matches = pool.complete(
        capacity, lambda gap: pool.pairs_and_triples(gap, order_fn)
    )
    for n_retained in sorted(
        {len(multi_matches) * trial // _TRIALS for trial in range(_TRIALS + 1)},
        reverse=True,
    ):
        remaining_counts = +pool.left
        for pattern, n_sequences in multi_matches[n_retained:]:
            for length in pattern:
                remaining_counts[length] += n_sequences
        yield Counter(
            dict(single_matches + multi_matches[:n_retained])
        ) + _pack_best_fit(remaining_counts, capacity)


class _PiecePool:
    """Pool of unassigned pieces, with pairs indexed by total length."""

    def __init__(self, counts: Mapping[int, int]):
        self.left = Counter(counts)
        self._lengths = sorted(+self.left)
        self._pairs: dict[int, list[Pattern]] = {}

    def complete(
        self, capacity: int, get_complements: Callable[[int], Iterable[Pattern]]
    ) -> list[tuple[Pattern, int]]:
        """Fill sequences by matching each length with its available complements; return (pattern, count) pairs."""
        pattern_counts = []
        for length in self._lengths[::-1]:
            for complement in get_complements(capacity - length):
                if not self.left[length]:
                    break
                if n_sequences := self._take((length, *complement)):
                    pattern_counts.append(((length, *complement), n_sequences))
        return pattern_counts

    def singles(self, gap: int) -> list[Pattern]:
        """Return the single-piece complement for `gap`, or an empty complement if the sequence is full."""
        return [(gap,) if gap else ()]

    def pairs_and_triples(self, gap: int, order_fn: Callable) -> Iterator[Pattern]:
        """Yield the pairs, then the triples, that sum to `gap`. `order_fn` receives candidates most balanced first."""
        yield from order_fn(self._pairs_of(gap))
        for longest in order_fn(self._between(-(-gap // 3), gap - 2)):
            yield from (
                (longest, *pair)
                for pair in order_fn(self._pairs_of(gap - longest))
                if pair[0] <= longest
            )

    def _take(self, pattern: Pattern) -> int:
        n_sequences = min(
            self.left[length] // pattern.count(length) for length in pattern
        )
        for length in pattern if n_sequences else ():
            self.left[length] -= n_sequences
            if not self.left[length]:
                self._lengths.remove(length)
        return n_sequences

    def _between(self, min_length: int, max_length: int) -> list[int]:
        return self._lengths[
            bisect_left(self._lengths, min_length) : bisect_right(
                self._lengths, max_length
            )
        ]

    def _pairs_of(self, total: int) -> list[Pattern]:
        """Return the pairs that sum to `total`. Cached on first use; exhausted lengths are pruned on every call."""
        pairs = self._pairs.get(total)
        if pairs is None:
            pairs = [
                (longer, total - longer)
                for longer in self._between(-(-total // 2), total - 1)
            ]
        self._pairs[total] = [
            pair for pair in pairs if self.left[pair[0]] and self.left[pair[1]]
        ]
        return self._pairs[total]


def _pack_best_fit(counts: Mapping[int, int], capacity: int) -> Counter:
    """Run best-fit decreasing bin packing, updating groups of identical sequences in bulk."""
    groups_by_gap: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    gaps: list[int] = []

    def add_group(pattern: Pattern, n_sequences: int) -> None:
        if n_sequences:
            groups_by_gap[capacity - sum(pattern)].append((pattern, n_sequences))
            insort(gaps, capacity - sum(pattern))

    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            best_idx = bisect_left(gaps, length)
            pattern, n_sequences = (
                groups_by_gap[gaps.pop(best_idx)].pop()
                if best_idx < len(gaps)
                else ((), n_remaining)
            )
            # The best-fit sequence remains the best fit until it has no room for another piece of this length.
            per_sequence = min((capacity - sum(pattern)) // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // per_sequence)
            add_group(pattern + (length,) * per_sequence, n_filled)
            add_group(pattern, n_sequences - n_filled if pattern else 0)
            n_remaining -= per_sequence * n_filled

    plan = Counter()
    for group in groups_by_gap.values():
        for pattern, n_sequences in group:
            plan[pattern] += n_sequences
    return plan
