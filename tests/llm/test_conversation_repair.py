"""Tests for conversation repair against a brute-force reference search. All chat turns are synthetic."""

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from mailsift.llm import edit_paths
from mailsift.llm.conversation_repair import (
    DEFAULT_COSTS,
    repair_conversations,
    build_repair_reports,
)
from mailsift.llm.turn_edits import (
    END,
    START,
    EditCosts,
    TurnEditor,
    ConversationSegment,
    Turn,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")


def find_faults(turns) -> list:
    faults = []
    for index, (role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0d]", text)
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in turns[:index]:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def search(turns, costs=DEFAULT_COSTS, merge=True) -> tuple[int, str, tuple]:
    """Search edit strings by cost, then lexicographically. `merge` prunes equivalent states; otherwise try all."""
    faults = find_faults(turns)
    frontier = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, audit, position, role_initials, repaired = heapq.heappop(frontier)
        if not VALID_ROLE_PREFIX.fullmatch(role_initials) or (
            merge and (position, role_initials[-1:]) in visited
        ):
            continue
        visited.add((position, role_initials[-1:]))
        if position == len(turns) and VALID_ROLE_SEQUENCE.fullmatch(role_initials):
            return cost, audit, repaired
        candidates = [(costs.insert, "I", (role, "")) for role in ("user", "assistant")]
        if position < len(turns):
            heapq.heappush(
                frontier,
                (
                    cost + costs.delete,
                    audit + "D",
                    position + 1,
                    role_initials,
                    repaired,
                ),
            )
            if faults[position] in (None, "truncated"):
                penalty = costs.truncated * (faults[position] == "truncated")
                candidates += [
                    (costs.rerole + penalty, "R", (role, turns[position][1]))
                    for role in ("user", "assistant")
                ]
                candidates += [(penalty, "K", turns[position])]
        for edit_cost, edit, turn in candidates:
            next_state = role_initials + (turn[0][:1] or "?"), (*repaired, turn)
            heapq.heappush(
                frontier,
                (cost + edit_cost, audit + edit, position + (edit != "I"), *next_state),
            )


def reference_reports(rows, expected_ids=()) -> dict:
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    reports = {}
    for conv_id, turn, *texts in rows:
        conversations[conv_id].append(
            (
                turn is not None,
                turn or 0,
                *(" " if text is None else text for text in texts),
            )
        )
    for conv_id, records in conversations.items():
        turn_numbers, turns = {
            turn for has_number, turn, *_ in records if has_number
        }, [record[2:] for record in sorted(records)]
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = map(
            find_faults(turns).count, ("blank", "duplicate", "truncated")
        )
        n_invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        )
        cost, audit, repaired = search(turns)
        digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        reports[conv_id] = (
            conv_id,
            gaps,
            *fault_counts,
            n_invalid_transitions,
            cost,
            audit,
            digest,
        )
    return reports


def make_malformed_rows(conv_id, n_turns: int) -> list[tuple]:
    rng, rows = random.Random(str(conv_id)), []
    for turn in range(n_turns):
        role = rng.choice(
            [("user", "assistant")[turn % 2]] * 6
            + ["user", "system", "tool", "agent", "", None]
        )
        text = rng.choice(
            [f"Turn {turn}. \n"] * 6
            + [f"cut {turn} é", "Again!", "Again!", " \t", " ", None]
        )
        rows += [
            (conv_id, rng.choice([turn] * 8 + [turn - 1, None]), role, text)
        ] * rng.choice([0, 2] + [1] * 8)
    return rows


def collect_reports(turns, **options) -> dict:
    rows = build_repair_reports(repair_conversations(turns, **options)).collect()
    reports = {row.conv_id: row for row in rows}
    assert len(reports) == len(rows)
    return reports


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=0, delete=9, insert=1, truncated=4)]
)
def test_short_conversations_get_min_cost_edits_with_lexicographic_tiebreak(costs):
    editor = TurnEditor(costs)
    templates = [
        *product(("system", "user", "assistant", "tool"), ("Fine{}.", "cut{}")),
        ("user", " "),
    ]
    for sequence in (
        sequence for size in range(4) for sequence in product(templates, repeat=size)
    ):
        turns = [
            (role, text.format(index)) for index, (role, text) in enumerate(sequence)
        ]
        actual = editor.repair(
            ConversationSegment([Turn(0, *turn, False) for turn in turns], None, True),
            START,
            END,
        )
        assert (actual["cost"], actual["audit"], tuple(actual["turns"])) == search(
            turns, costs, merge=False
        )


@pytest.mark.parametrize("modulus", [edit_paths.HASH_MODULUS, 3, 1])
def test_path_order_matches_string_order_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(edit_paths, "HASH_MODULUS", modulus)
    rng, paths = random.Random(1), [edit_paths.Path()]
    for _ in range(150):
        paths.append(
            rng.choice(paths[-4:]) + "".join(rng.choices("DKKKKK", k=rng.randint(1, 6)))
        )
    path_strings = [(path, str(path)) for path in paths]
    assert all(
        (left < right) == (left_str < right_str)
        for (left, left_str), (right, right_str) in product(path_strings, repeat=2)
    )


def test_repairs_example_conversation(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (1, "user", "Hi!"),
        (4, "user", "Hello"),
        (5, "user", "?"),
    ]
    (row,) = repair_conversations(
        spark.createDataFrame([(7, *turn) for turn in turns], SCHEMA)
    ).collect()
    # KKDRKI also costs 8, but loses the lexicographic tiebreak.
    assert row[:-2] == (7, 0, 2, 0, 1, 1, 3, 8, "KKDDR")
    assert list(map(":".join, row.turns)) == [
        "system:Be brief.",
        "user:Hi!",
        "assistant:?",
    ]


@pytest.mark.parametrize("stretch_turns", [1024, 9], ids=["whole", "cut"])
def test_malformed_conversation_repairs_match_reference_search(spark, stretch_turns):
    rows = [
        row
        for conv_id in [*range(150), None]
        for row in make_malformed_rows(conv_id, 3 + (conv_id or 0) % 11)
    ]
    rows += make_malformed_rows(200, 700) + [
        (201, None, "user", f"Same turn {number}.") for number in range(101)
    ]
    rows += [(202, 0, "user", "Storm.")] * 60 + [
        (203, 0, "user", "long " * 200_000),
        (204, None, None, None),
    ]
    random.Random(2).shuffle(rows)
    clashing_columns = dict.fromkeys(
        ["conversation", "place", "turns", "count", "audit", "a.b"], F.lit("x")
    )
    turns = spark.createDataFrame(rows, SCHEMA).withColumns(clashing_columns)

    assert collect_reports(turns, stretch_turns=stretch_turns) == reference_reports(
        rows
    )


def test_skewed_conversation_is_repaired_in_bounded_segments(spark):
    turns = spark.range(20_000).selectExpr(
        "if(id < 19990, 'hot', 'cold') AS conv_id",
        "id AS turn",
        "'user' AS role",
        "concat(id, '.') AS text",
    )
    repaired = repair_conversations(turns, stretch_turns=500)
    assert repaired.agg(F.max(F.size("turns"))).first()[0] == 500
    actual = {
        row.conv_id: (row.cost, row.audit)
        for row in build_repair_reports(repaired).collect()
    }
    assert actual == {"hot": (19_990, "KR" * 9995), "cold": (10, "KR" * 5)}


def test_handles_missing_conversations_and_gap_count_overflow(spark):
    turns = spark.createDataFrame(
        [(1, -(2**63), "user", "Far."), (1, 2**63 - 1, "assistant", "Apart.")], SCHEMA
    )
    expected_ids = spark.createDataFrame([(None,), (None,), (1,)], "conv_id bigint")
    missing_report, overflow_report = (
        build_repair_reports(repair_conversations(turns), expected_ids)
        .orderBy("conv_id")
        .collect()
    )

    assert missing_report == (None, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    assert (overflow_report.gaps, overflow_report.audit) == (None, "KK")
    assert collect_reports(turns.limit(0)) == {}
