"""Repair conversation structure with minimum-cost edits, and record an audit trail of them.

    repaired = repair_conversations(turns)
    reports = build_repair_reports(repaired)

Conversations are repaired in segments with a bounded number of turns. Nearly all fit in a single segment, and
their texts are shuffled once. Longer ones are sorted and split across tasks. Each segment is summarized by its
optimal paths from every entry state, the summaries are combined by tree aggregation, and a top-down pass assigns
each segment its entry and exit states. The result is the same as repairing the conversation in one piece.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from mailsift.llm.bloom import BloomFilter
from mailsift.llm.edit_paths import Transition, as_one_step, moves_taken
from mailsift.llm.execution import (
    iter_chunks,
    make_chunked_udf,
    numbered,
    checkpoint_and_clean_shuffles,
)
from mailsift.llm.turn_edits import (
    COUNT_FIELDS,
    END,
    START,
    EditCosts,
    TurnEditor,
    ConversationSegment,
    Turn,
)
from mailsift.operators.frames import deduplicate_by_key, require_columns

TURNS_PER_SEGMENT = 1024
DEFAULT_COSTS = EditCosts()

# `conversation` wraps the id in a struct to make joins null-safe, so rows with a null id also form a conversation.
_POSITION_KEY = ["conversation", "place"]
_TRANSITIONS_TYPE = "array<struct<entry: int, exit: int, cost: bigint, edits: string>>"
_COUNT_FIELDS = ", ".join(f"{name} bigint" for name in COUNT_FIELDS)
_REPAIR_SCHEMA = (
    f"{_COUNT_FIELDS}, audit string, turns array<struct<role: string, text: string>>"
)


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = DEFAULT_COSTS,
    stretch_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Edit rows of `conv_id`, `turn`, `role` and `text` so that each conversation's role initials match (s?(ua)+)?.

    Only a turn's first defect is counted: `blank` (only ASCII whitespace), `duplicate` (same role and text as an
    earlier turn) or `truncated` (does not end in . ! or ?). The edits are Keep, Rerole to user or assistant, Delete
    (required for blank and duplicate turns) and Insert of an empty turn. The minimum-cost sequence is chosen, with
    ties broken by the lexicographic order of its initials, the `audit`. `gaps` counts skipped turn numbers (null on
    bigint overflow), and `illegal` counts adjacent pairs whose role initials are not su, ua or au.

    Returns one row per segment: `conv_id`, `place` (the segment's sort key within its conversation), the counts
    above, `cost`, `audit`, the repaired `turns`, and `is_whole`. `stretch_turns` only affects segment boundaries.

    Turns are ordered by turn number, nulls first, then by role and text. A null role or text becomes a single
    space, and rows with a null id form one conversation. A repeated row is a duplicate unless it is blank.
    Texts are compared in full regardless of length, other columns are ignored, and empty input gives empty output.
    """
    require_columns(turns, "conv_id", "turn", "role", "text")
    if stretch_turns < 2:
        raise ValueError(f"a stretch must hold at least two turns, not {stretch_turns}")
    editor = TurnEditor(costs)
    string_cols = (
        F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(" ")))
        for name in ("role", "text")
    )
    df = turns.select(F.struct("conv_id"), F.col("turn").cast("bigint"), *string_cols)
    df = df.toDF("conversation", "turn", "role", "text")

    oversized_keys = checkpoint_and_clean_shuffles(
        df.groupBy("conversation")
        .count()
        .where(F.col("count") > stretch_turns)
        .drop("count")
    )
    if oversized_keys.isEmpty():
        return _repair_segments(_build_single_segments(df), editor, is_whole=True)
    # Unlike a join, the Bloom filter does not shuffle a conversation into one partition. A false positive
    # only sends a short conversation through segmentation.
    oversized_filter = BloomFilter.of_keys(oversized_keys)
    single_segments = _build_single_segments(oversized_filter.ruled_out(df))
    split_segments = _split_into_segments(
        oversized_filter.passed(df), editor, stretch_turns
    )
    return _repair_segments(single_segments, editor, is_whole=True).union(
        checkpoint_and_clean_shuffles(
            _repair_segments(split_segments, editor, is_whole=False)
        )
    )


def build_repair_reports(
    repaired: DataFrame, expected_ids: DataFrame | None = None
) -> DataFrame:
    """Summarize `repair_conversations` per conversation: `conv_id`, its counts, `cost`, `audit` and `repaired_sha256`.

    The digest covers the repaired turns formatted as role:text lines. It must be computed sequentially, so the
    segments of a long conversation are streamed through a single task. A `conv_id` in `expected_ids` that has
    no turns gets zero counts, an empty audit and the digest of the empty string.
    """
    lines = F.array_join(
        F.transform("turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )
    single_segment_reports = repaired.where("is_whole").select(
        "conv_id", *COUNT_FIELDS, "audit", F.sha2(lines, 256).alias("repaired_sha256")
    )

    split_segments = repaired.where(~F.col("is_whole"))
    count_aggs = (
        F.when(F.count(name) == F.count("*"), F.try_sum(name)).alias(name)
        for name in COUNT_FIELDS
    )
    totals = split_segments.groupBy(F.struct("conv_id").alias("conversation")).agg(
        *count_aggs
    )
    sorted_segments = split_segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "place"
    )
    digests = _merge_segment_reports(
        sorted_segments.select("conv_id", "audit", lines.cast("binary").alias("lines"))
    )
    reports = single_segment_reports.unionByName(
        _with_conversation_key(digests)
        .join(totals, "conversation")
        .drop("conversation")
    )
    if expected_ids is None:
        return reports

    expected_keys = expected_ids.select(
        F.struct("conv_id").alias("conversation")
    ).distinct()
    joined = _with_conversation_key(reports).join(expected_keys, "conversation", "full")
    defaults = dict.fromkeys(COUNT_FIELDS, 0) | {
        "audit": "",
        "repaired_sha256": sha256().hexdigest(),
    }
    is_missing = F.col("audit").isNull()
    return joined.select(
        "conversation.conv_id",
        *(
            F.when(is_missing, value).otherwise(F.col(name)).alias(name)
            for name, value in defaults.items()
        ),
    )


def _with_conversation_key(reports: DataFrame) -> DataFrame:
    return reports.withColumn("conversation", F.struct("conv_id"))


def _collect_sorted_turns(is_repeat: Column) -> Column:
    """Aggregate a group's rows into a sorted array of `Turn` structs."""
    turn = F.struct(
        F.col("turn").alias("number"), "role", "text", is_repeat.alias("is_repeat")
    )
    return F.sort_array(F.collect_list(turn)).alias("turns")


def _group_index(group_size: int) -> Column:
    return F.call_function("div", F.col("place"), F.lit(group_size)).alias("place")


def _build_single_segments(df: DataFrame) -> DataFrame:
    """Build one segment per conversation, with `START` as its `entry` state and `END` as its `exit` state."""
    segments = df.groupBy("conversation").agg(_collect_sorted_turns(F.lit(False)))
    context_cols = {
        "place": F.lit(0).cast("bigint"),
        "before": F.slice("turns", 1, 0),
        "is_last": F.lit(True),
    }
    return segments.withColumns(
        context_cols | {"entry": F.lit(START), "exit": F.lit(END)}
    )


def _split_into_segments(
    df: DataFrame, editor: TurnEditor, segment_size: int
) -> DataFrame:
    """Split conversations of any length into segments, each with its `entry` and `exit` states on the optimal path."""
    df, n_rows = numbered(df.orderBy(*df.columns), "place")
    turn_digests = df.select(
        "conversation",
        "role",
        F.sha2("text", 256).alias("digest"),
        (-F.col("place")).alias("lead"),
    )
    first_occurrences = deduplicate_by_key(
        turn_digests, ["conversation", "role", "digest"], greatest="lead"
    )
    flagged = df.join(
        first_occurrences.select((-F.col("lead")).alias("place"), "lead"),
        "place",
        "left",
    )
    segments = checkpoint_and_clean_shuffles(
        flagged.groupBy("conversation", _group_index(segment_size)).agg(
            _collect_sorted_turns(F.col("lead").isNull())
        )
    )

    previous_turns = segments.select(
        "conversation", F.col("place") + 1, F.slice("turns", -1, 1)
    ).toDF(*_POSITION_KEY, "before")
    non_final_positions = segments.select(
        "conversation", F.col("place") - 1, F.lit(False)
    ).toDF(*_POSITION_KEY, "is_last")
    segments = checkpoint_and_clean_shuffles(
        segments.join(previous_turns, _POSITION_KEY, "left")
        .join(non_final_positions, _POSITION_KEY, "left")
        .fillna({"is_last": True})
    )

    summarize_udf = make_chunked_udf(
        lambda *columns: [
            as_one_step(editor.steps(s)) for s in _iter_segments(*columns)
        ],
        _TRANSITIONS_TYPE,
    )
    summaries = segments.select(
        *_POSITION_KEY, summarize_udf(*ConversationSegment._fields).alias("moves")
    )
    return segments.join(
        _select_best_transitions(summaries, -(-n_rows // segment_size), segment_size),
        _POSITION_KEY,
    )


def _select_best_transitions(
    summaries: DataFrame, n_positions: int, fan_in: int
) -> DataFrame:
    """Return each summary's `entry` and `exit` states on the optimal path through its conversation."""
    if n_positions <= 1:
        return summaries.select(
            *_POSITION_KEY, F.lit(START).alias("entry"), F.lit(END).alias("exit")
        )

    def trace_paths(members: pa.Array, *boundary_states: pa.Array) -> list:
        return list(
            map(
                moves_taken,
                _steps(members),
                *(states.to_pylist() for states in boundary_states),
            )
        )

    members = F.sort_array(F.collect_list(F.struct("place", "moves"))).alias("members")
    groups = checkpoint_and_clean_shuffles(
        summaries.groupBy("conversation", _group_index(fan_in)).agg(members)
    )
    group_transitions = make_chunked_udf(
        lambda members: list(map(as_one_step, _steps(members))), _TRANSITIONS_TYPE
    )("members.moves")
    parent_states = _select_best_transitions(
        groups.select(*_POSITION_KEY, group_transitions.alias("moves")),
        -(-n_positions // fan_in),
        fan_in,
    )
    best_transitions = make_chunked_udf(trace_paths, _TRANSITIONS_TYPE)(
        "members.moves", "entry", "exit"
    )
    group_paths = groups.join(parent_states, _POSITION_KEY).select(
        "conversation", "members.place", best_transitions.alias("move")
    )
    member_transitions = group_paths.select(
        "conversation", F.inline(F.arrays_zip("place", "move"))
    )
    return member_transitions.select(*_POSITION_KEY, "move.entry", "move.exit")


def _repair_segments(
    segments: DataFrame, editor: TurnEditor, is_whole: bool
) -> DataFrame:
    def repair_chunk(
        entry_states: pa.Array, exit_states: pa.Array, *columns: pa.Array
    ) -> list[dict]:
        return list(
            map(
                editor.repair,
                _iter_segments(*columns),
                entry_states.to_pylist(),
                exit_states.to_pylist(),
            )
        )

    result = make_chunked_udf(repair_chunk, _REPAIR_SCHEMA)(
        "entry", "exit", *ConversationSegment._fields
    )
    repaired = segments.select("conversation.conv_id", "place", result.alias("result"))
    return repaired.select(
        "conv_id", "place", "result.*", F.lit(is_whole).alias("is_whole")
    )


def _to_named_tuples[T](list_array: pa.ListArray, tuple_type: type[T]) -> list[list[T]]:
    """Convert lists of structs to lists of named tuples. Null lists become empty lists."""
    items = starmap(
        tuple_type,
        zip(*(field.to_pylist() for field in list_array.flatten().flatten())),
    )
    return [
        [next(items) for _ in range(length or 0)]
        for length in list_array.value_lengths().to_pylist()
    ]


def _iter_segments(
    turns: pa.Array, before: pa.Array, is_last: pa.Array
) -> Iterator[ConversationSegment]:
    previous_turns = (
        next(iter(turn_list), None) for turn_list in _to_named_tuples(before, Turn)
    )
    return map(
        ConversationSegment,
        _to_named_tuples(turns, Turn),
        previous_turns,
        is_last.to_pylist(),
    )


def _steps(members: pa.Array) -> Iterator[list[list[Transition]]]:
    return (_to_named_tuples(group.values, Transition) for group in members)


def _merge_segment_reports(segments: DataFrame) -> DataFrame:
    """Concatenate `audit` and hash `lines` per `conv_id`. A conversation's rows must be consecutive and in order."""
    schema = segments.select(
        "conv_id", "audit", F.sha2("lines", 256).alias("repaired_sha256")
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(chunk.to_pylist() for chunk in iter_chunks(batches))
        for conv_id, conv_segments in groupby(rows, key=lambda row: row["conv_id"]):
            audits, digest, separator = [], sha256(), b""
            for segment in conv_segments:
                audits.append(segment["audit"])
                if segment["lines"]:
                    digest.update(separator + segment["lines"])
                    separator = b"\n"
            yield pa.record_batch(
                [[conv_id], ["".join(audits)], [digest.hexdigest()]], arrow_schema
            )

    return segments.mapInArrow(merge_partition, schema)
