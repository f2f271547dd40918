"""Utilities for half-open index ranges."""

from collections.abc import Iterable

Span = tuple[int, int]


def merged(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    result: list[Span] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = result[-1][0], max(result[-1][1], end)
        else:
            result.append((start, end))
    return result


def remove_spans(data: bytes, spans: list[Span]) -> bytes:
    """Return ``data`` without the given spans, which must be sorted and disjoint."""
    boundaries = [0, *(boundary for span in spans for boundary in span), len(data)]
    return b"".join(
        data[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
