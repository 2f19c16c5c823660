"""Detect defects in conversation turns and repair them with minimum-cost edits.

A valid conversation is either empty, or an optional system turn followed by user/assistant turn pairs.
Roles are matched by their first letter.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import pairwise, product
from typing import NamedTuple

from mailsift.llm.edit_paths import Transition, find_min_cost_paths

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
DELETE, INSERT, KEEP, REROLE = "DIKR"
DEFECT_TYPES = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNT_FIELDS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

# Maps each state to (expected role, next state).
_EXPECTED_TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}
_CLOSING_INSERTS = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
_ROLE_INITIALS = ("s", "u", "a")
_VALID_ROLE_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_MAX_COUNT = 2**63 - 1


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a turn is free; `truncated` is a penalty per truncated turn not deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class Turn(NamedTuple):
    """One row of a conversation. `is_repeat` marks a known duplicate of an earlier turn's role and text."""

    number: int | None
    role: str
    text: str
    is_repeat: bool


class ConversationSegment(NamedTuple):
    """Consecutive `turns`, the preceding turn (`before`) if any, and whether the segment ends the conversation."""

    turns: Sequence[Turn]
    before: Turn | None
    is_last: bool


class TurnEditor:
    """Finds and applies the minimum-cost edit sequence."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._moves = {
            key: self._best_moves(*key)
            for key in product((*_ROLE_INITIALS, None), (*DEFECT_TYPES, None))
        }
        self._closing = [
            Transition(state, END, n * costs.insert, n * INSERT)
            for state, n in _CLOSING_INSERTS.items()
        ]

    def steps(self, segment: ConversationSegment) -> list[list[Transition]]:
        """Return the candidate transitions for each turn, plus the closing transitions for a final segment."""
        return self._steps(segment, _detect_defects(segment.turns))

    def repair(self, segment: ConversationSegment, start: int, end: int) -> dict:
        """Apply the minimum-cost edits between two states; return `COUNT_FIELDS`, `audit` and the repaired `turns`."""
        defects = _detect_defects(segment.turns)
        cost, path = find_min_cost_paths(self._steps(segment, defects), start)[end]
        edit_script = str(path)
        turn_pairs = list(pairwise(filter(None, [segment.before, *segment.turns])))
        gaps = sum(
            max(curr.number - prev.number - 1, 0)
            for prev, curr in turn_pairs
            if prev.number is not None
        )
        return {
            "gaps": gaps if gaps <= _MAX_COUNT else None,
            **{defect: defects.count(defect) for defect in DEFECT_TYPES},
            "illegal": sum(
                (prev.role[:1], curr.role[:1]) not in _VALID_ROLE_PAIRS
                for prev, curr in turn_pairs
            ),
            "cost": cost,
            "audit": edit_script,
            "turns": list(_apply_edits(edit_script, iter(segment.turns), start)),
        }

    def _steps(
        self, segment: ConversationSegment, defects: list[str | None]
    ) -> list[list[Transition]]:
        role_initials = (
            turn.role[:1] if turn.role.startswith(_ROLE_INITIALS) else None
            for turn in segment.turns
        )
        return [self._moves[key] for key in zip(role_initials, defects)] + [
            self._closing
        ] * segment.is_last

    def _best_moves(
        self, role_initial: str | None, defect: str | None
    ) -> list[Transition]:
        """Return the cheapest transition per state pair, sorted by cost. Each consumes a turn after any insertions."""
        costs, transitions = self._costs, []
        for entry_state in _EXPECTED_TRANSITIONS:
            state = entry_state
            # A third insertion would reach the same state as the first.
            for n_inserts in range(3):
                edits = [(state, costs.delete, DELETE)]
                if defect in (None, TRUNCATED):
                    penalty = costs.truncated * (defect == TRUNCATED)
                    edits += [
                        (_kept(state, role_initial), penalty, KEEP),
                        (
                            _EXPECTED_TRANSITIONS[state][1],
                            costs.rerole + penalty,
                            REROLE,
                        ),
                    ]
                transitions += (
                    Transition(
                        entry_state,
                        exit_state,
                        n_inserts * costs.insert + cost,
                        n_inserts * INSERT + edit,
                    )
                    for exit_state, cost, edit in edits
                    if exit_state is not None
                )
                state = _EXPECTED_TRANSITIONS[state][1]
        best_transitions = {}
        for transition in sorted(transitions, key=lambda t: (t.cost, t.edits)):
            best_transitions.setdefault((transition.entry, transition.exit), transition)
        return list(best_transitions.values())


def _kept(state: int, role_initial: str | None) -> int | None:
    """Return the next state when a turn keeps its role, or None if that role is invalid in `state`."""
    expected_role, next_state = _EXPECTED_TRANSITIONS[state]
    if role_initial == expected_role[0]:
        return next_state
    return AFTER_SYSTEM if (state, role_initial) == (START, "s") else None


def _detect_defects(turns: Sequence[Turn]) -> list[str | None]:
    """Return the first matching defect in `DEFECT_TYPES` for each turn, or None for a clean turn."""
    defects, seen = [], set()
    for _, role, text, is_repeat in turns:
        last_char = text.rstrip(_WHITE_SPACE)[-1:]
        if not last_char:
            defects.append(BLANK)
        elif is_repeat or (role, text) in seen:
            defects.append(DUPLICATE)
        else:
            defects.append(None if last_char in ".!?" else TRUNCATED)
        seen.add((role, text))
    return defects


def _apply_edits(
    edit_script: str, turns: Iterator[Turn], state: int
) -> Iterator[tuple[str, str]]:
    """Apply `edit_script` and yield the (role, text) of each resulting turn."""
    for edit in edit_script:
        turn = None if edit == INSERT else next(turns)
        if edit == KEEP:
            state = _kept(state, turn.role[0])
            yield turn.role, turn.text
        elif edit != DELETE:
            role, state = _EXPECTED_TRANSITIONS[state]
            yield role, turn.text if turn else ""
