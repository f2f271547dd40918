"""Front coding and LCP-aware merging of sorted suffix runs.

A run is a sequence of ``(lcp, suffix, label)`` entries sorted by suffix. ``lcp`` is the length of
the longest common prefix (LCP) with the previous suffix, and ``label`` is an opaque byte payload.
The merge avoids comparing known prefixes again, following Ng and Kakehi (2008) and Bingmann,
Sanders and Schimek (2020).
"""

import struct
from collections.abc import Iterable, Iterator, Sequence

import zstandard

Entry = tuple[int, bytes, bytes]

_HEADER_FORMAT = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_EXHAUSTED = (-1, b"", b"")


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the length of the common prefix, assuming the first ``known`` bytes match."""
    end = min(len(left), len(right))
    left, right = left[known:end], right[known:end]
    if left == right:
        return end
    if left[0] != right[0]:
        return known
    diff_bits = int.from_bytes(left, "big") ^ int.from_bytes(right, "big")
    return end - (diff_bits.bit_length() + 7) // 8


def encode_run(
    suffixes: list[tuple[bytes, bytes]], compressor: zstandard.ZstdCompressor
) -> bytes:
    """Sort, front-code and compress ``(suffix, label)`` pairs."""
    parts, previous = [], b""
    for suffix, label in sorted(suffixes):
        lcp = common_prefix(previous, suffix)
        header = struct.pack(_HEADER_FORMAT, lcp, len(suffix) - lcp, len(label))
        parts += (header, label, suffix[lcp:])
        previous = suffix
    return compressor.compress(b"".join(parts))


def decode_run(data: bytes) -> Iterator[Entry]:
    """Yield the entries of a run written by `encode_run`. ``data`` must already be decompressed."""
    offset, suffix = 0, b""
    while offset < len(data):
        lcp, tail_length, label_length = struct.unpack_from(
            _HEADER_FORMAT, data, offset
        )
        label_start = offset + _HEADER_BYTES
        label_end = label_start + label_length
        offset = label_end + tail_length
        suffix = suffix[:lcp] + data[label_end:offset]
        yield lcp, suffix, data[label_start:label_end]


def merge_runs(runs: Sequence[Iterable[Entry]]) -> Iterator[Entry]:
    """Merge one or more sorted runs using an LCP-aware loser tree.

    Each node stores the run that lost there, and ``lcps`` holds the LCP of that run's head with the
    head that beat it. On the path from the previous winner to the root, both LCPs in a comparison
    are therefore relative to that winner. The head with the longer LCP sorts first, with no byte
    comparison needed. If the LCPs are equal, the comparison starts after that prefix.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    lcps = [head[0] for head in heads]

    def compare_heads(run_a: int, run_b: int) -> tuple[int, int]:
        if lcps[run_a] < lcps[run_b]:
            return run_b, run_a
        if lcps[run_a] == lcps[run_b] >= 0:
            left, right = heads[run_a][1], heads[run_b][1]
            lcp = common_prefix(left, right, lcps[run_a])
            if left[lcp : lcp + 1] > right[lcp : lcp + 1]:
                run_a, run_b = run_b, run_a
            lcps[run_b] = lcp
        return run_a, run_b

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while lcps[winner] >= 0:
        yield lcps[winner], *heads[winner][1:]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        lcps[winner] = heads[winner][0]
        node = (winner + num_runs) // 2
        while node:
            if lcps[winner] <= lcps[losers[node]]:
                winner, losers[node] = compare_heads(winner, losers[node])
            node //= 2
