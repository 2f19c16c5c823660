"""Minimum-cost paths through a small automaton, with ties broken by the lexicographically smallest edit string.

Copying the edit string at every step would be quadratic. Paths are a persistent data structure instead: each node
appends one edit to a shared prefix. Ties are broken at the end of the longest common prefix, which is found in
logarithmic time using rolling hashes and binary lifting.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

HASH_MODULUS = 2**61 - 1

_HASH_BASE = 1_000_003


class Transition(NamedTuple):
    """A transition from state `entry` to state `exit` that applies `edits`, encoded as one character per edit."""

    entry: int
    exit: int
    cost: int
    edits: str


class Path:
    """An edit string with shared prefixes. Paths are comparable only if they descend from the same empty root."""

    __slots__ = ("_ancestors", "_edit", "_hash", "_length")

    def __init__(self, parent: "Path | None" = None, edit: str = ""):
        # _ancestors[k] is the prefix that is 2^k edits shorter.
        self._ancestors = []
        self._edit = edit
        self._hash = 0
        self._length = 0
        if parent is not None:
            self._hash = (parent._hash * _HASH_BASE + ord(edit)) % HASH_MODULUS
            self._length = parent._length + 1
            self._ancestors.append(parent)
            for level in range(self._length.bit_length() - 1):
                self._ancestors.append(parent := parent._ancestors[level])

    def __add__(self, edits: str) -> "Path":
        path = self
        for edit in edits:
            path = Path(path, edit)
        return path

    def __str__(self) -> str:
        edits, path = [], self
        while path._ancestors:
            edits.append(path._edit)
            path = path._ancestors[0]
        return "".join(reversed(edits))

    def __lt__(self, other: "Path") -> bool:
        length = min(self._length, other._length)
        left = self._prefix(length)
        right = other._prefix(length)
        for level in reversed(range(length.bit_length())):
            if (
                level < len(left._ancestors)
                and left._ancestors[level]._hash != right._ancestors[level]._hash
            ):
                left = left._ancestors[level]
                right = right._ancestors[level]
        # Different hashes prove the prefixes differ, but equal hashes may be a collision, so verify each edit
        # back to the common ancestor. Without a collision this takes one step.
        is_less = self._length < other._length
        while left is not right:
            if left._edit != right._edit:
                is_less = left._edit < right._edit
            left = left._ancestors[0]
            right = right._ancestors[0]
        return is_less

    def _prefix(self, length: int) -> "Path":
        path = self
        while path._length > length:
            path = path._ancestors[(path._length - length).bit_length() - 1]
        return path


def find_min_cost_paths(
    steps: Iterable[Sequence[Transition]], start: int
) -> dict[int, tuple[int, Path]]:
    """Return the optimal cost and edit path to each state reachable from `start` with one transition per step.

    Of two equal-cost paths to a state, neither may be a prefix of the other, so extending them preserves their order.
    """
    frontier = {start: (0, Path())}
    for transitions in steps:
        next_frontier = {}
        for entry, target, step_cost, edits in transitions:
            if entry in frontier:
                (cost, path), best = frontier[entry], next_frontier.get(target)
                if best is None or cost + step_cost <= best[0]:
                    candidate = cost + step_cost, path + edits
                    next_frontier[target] = (
                        candidate if best is None else min(best, candidate)
                    )
        frontier = next_frontier
    return frontier


def as_one_step(steps: Sequence[Sequence[Transition]]) -> list[Transition]:
    """Collapse `steps` into a single step with one transition per optimal path.

    Each transition has a single edit that encodes the lexicographic rank of its full path among those from the
    same entry state. The optimal path through collapsed steps therefore visits the same boundary states as the
    optimal path through the original steps.
    """
    transitions = []
    for entry in sorted({transition.entry for transition in steps[0]}):
        ranked_paths = sorted(
            find_min_cost_paths(steps, entry).items(), key=lambda item: item[1][1]
        )
        transitions += (
            Transition(entry, target, cost, chr(ord("0") + rank))
            for rank, (target, (cost, _)) in enumerate(ranked_paths)
        )
    return transitions


def moves_taken(
    steps: Sequence[Sequence[Transition]], start: int, end: int
) -> list[Transition]:
    """Return the transitions on the optimal path from `start` to `end` through steps built by `as_one_step`."""
    selected, state = [], start
    for transitions, edit in zip(
        steps, str(find_min_cost_paths(steps, start)[end][1]), strict=True
    ):
        selected.append(
            next(t for t in transitions if (t.entry, t.edits) == (state, edit))
        )
        state = selected[-1].exit
    return selected
