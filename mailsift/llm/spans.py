"""Utilities for text spans, represented as half-open [start, end) intervals."""

from collections.abc import Iterable, Sequence


def merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Sort spans and merge any that overlap or are adjacent."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def replace_spans[T: (str, bytes)](
    text: T, spans: list[tuple[int, int]], replacement: T
) -> T:
    """Replace each span in `text` with `replacement`. `spans` must already be sorted and merged."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return replacement.join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
