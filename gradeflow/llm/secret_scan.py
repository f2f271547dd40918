"""Credential detection using regex patterns and a compression-based entropy check.

Regexes produce the base findings: assignments to names such as ``password``, access key ids and
long hexadecimal strings. Strings in a sensitive context are additional candidates:

- the password in a URL, and any value assigned to a name such as ``password``;
- every long non-prose token from the line containing a sensitive keyword through the first line of
  the next paragraph, with no distance limit. A token is non-prose if it mixes character classes,
  appears in a value position, or exceeds the maximum word length.

Zstandard, using a dictionary of identifiers, compresses the surrounding text with and without the
candidate. An identifier or phrase adds few bytes because it consists of known substrings. A random
key adds at least the entropy of its alphabet and is reported as ``novel``. A key wrapped over
several lines, as in a PEM file, is treated as one candidate and one finding.
"""

import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from gradeflow.llm.corpus import map_to_rows, sanitized_text
from gradeflow.llm.findings import (
    Finding,
    Scanner,
    normalize_findings,
    report_findings,
    scan_texts,
    iter_matching_texts,
)

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "novel")

# Words commonly used in identifiers and placeholders near credentials.
COMMON_IDENTIFIERS = tuple(
    """access account admin application authentication authorization bearer cache callback
    certificate change client config configuration connection context create credential current
    database default development dummy encode encryption endpoint environment example expiration
    factory field file from generate handler hash header here identifier insert instance length
    load local manager message name options parameter password path placeholder private process
    production property provider public random read refresh replace request resource response
    sample secret security server service session settings signature storage store string system
    test token update user validate value variable version with your""".split()
)

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED = 6
_STANDALONE_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}
_SENSITIVE = re.compile(
    "passw|passphrase|pwd|secret|token|key|credential|auth(?:oriz|oris|entic|[^o])|bearer|private"
    "|signature|session|cookie|webhook",
    re.IGNORECASE | re.ASCII,
)
_URL_PASSWORD = re.compile(r"""://[^\s/:@]*:([^\s/"']+)@""", re.ASCII)
_ASSIGNED_VALUE = re.compile(
    r"""(?:passw(?:or)?d|passphrase|pwd|secret|token|(?:api|secret)[_-]?key|credentials?)"""
    r"""["']?\]?[ \t]*(?::=|=>|[:=](?![:=]))[ \t]*(?:"([!#-~]+)"|'([!-&(-~]+)'|([!-~]+))""",
    re.IGNORECASE | re.ASCII,
)
# Values that reference a secret without containing it: variables, templates, paths and code.
_REFERENCE = re.compile(
    r"""[fb]?["'`]*(?:\$[A-Za-z_]+|[$%#]?[{(<]+[\w.:-]+(?:[})>]+s?)?|[.~]*(?:/[\w.-]+)+)["'`,;)]*"""
)
_CODE = re.compile(
    r"""[A-Za-z_]+(?:\.[A-Za-z_]\w*)*(?:[(\[][\w.,=:"'()\[\]]*)?[,;:.)\]]*"""
)
_TRIGGER = "|".join(
    [
        f"(?i:{_SENSITIVE.pattern})",
        *(p.pattern for p in (*_STANDALONE_PATTERNS.values(), _URL_PASSWORD)),
    ]
)
_END_OF_CONTEXT = re.compile(r"\n[ \t\r]*\n\s*[^\n]*|\Z")
_VALUE_PREFIX = re.compile(r"""(?:[:=] ?|["']|Bearer )\Z""")
_MAX_WORD_LENGTH = 23
_IDENTIFIER = re.compile(r"\b[A-Za-z_]{4,64}\b")
_IDENTIFIER_PART = re.compile("[A-Z]?[a-z]{3,}|[A-Z]{4,}")
_MIXED_CHARACTERS = re.compile("[a-z][A-Z]|[A-Za-z][0-9]|[0-9][A-Za-z]")
_KEYBOARD_RUNS = ("abcdefghijklmnopqrstuvwxyz", "01234567890", "qwertyuiop")
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
# Line breaks may be escaped, and lines may be indented, quoted or commented out.
_LINE_BREAK = (
    r"""(?:(?:\\r)?(?:\\n)?(?:["'][ ,+\\]*|[ \t]*)\r?\n[ \t"'#>*]*|(?:\\r)?\\n)"""
)
_NEXT_LINE = re.compile(
    rf"""{_LINE_BREAK}(?P<line>{_KEY_CHARACTER}+={{0,2}})(?=[ \t]*(?:[\r\n\\"'`<]|$))"""
)
_END_OF_KEY = re.compile(f"(?<==)|{_LINE_BREAK}-----END")
# Character classes for hexadecimal, base32 and any larger alphabet.
_ENCODINGS = (
    (string.digits, "abcdef", "ABCDEF"),
    ("234567", string.ascii_uppercase),
    ("234567", string.ascii_lowercase),
    (string.digits, string.ascii_lowercase, string.ascii_uppercase),
)
# A token with fewer distinct characters is a placeholder rather than a key in a custom alphabet.
_MIN_ALPHABET_SIZE = len(string.digits)
# At this average number of occurrences per character, nearly the whole alphabet has been observed.
_ALPHABET_COVERAGE_FACTOR = 4
_CONTROL_KEYS = 4
# Zstandard's own headers and tables can shrink by a few bytes when the candidate is added.
_HEADER_SLACK = 4
# Zstandard skips matching in the last bytes of its input, so pad it to let known words match.
_PADDING = b"\n" * 32

_Span = tuple[int, int]


@dataclass(frozen=True)
class NoveltyRule:
    """Thresholds for reporting a token as incompressible.

    Attributes:
        min_length: minimum token length in characters.
        min_value_length: minimum length of a password in a URL or an assignment.
        context: number of characters on each side to compress with the candidate.
        min_ratio: added bytes per character at which a candidate is reported regardless of its
            alphabet. Short keys in prose reach it; identifiers made of known words add about 0.5.
        min_entropy_share: minimum fraction of its entropy that any other candidate must add. Long
            keys, and keys surrounded by other keys, add little more than that entropy, which is
            0.75 bytes per character for base64.
    """

    min_length: int = 16
    min_value_length: int = 8
    context: int = 1024
    min_ratio: float = 0.8
    min_entropy_share: float = 0.9


def find_secrets(
    docs: DataFrame, identifiers: Sequence[str] = (), rule: NoveltyRule = NoveltyRule()
) -> DataFrame:
    """Return each document's ``doc_id`` and ``findings``, sorted by start, then `KINDS` order.

    A finding has ``kind``, ``start`` and ``end`` in code points, and ``base``; it never contains
    the secret itself. ``identifiers``, e.g. from `find_frequent_identifiers`, extend the
    compression dictionary. Null and empty texts have no findings, and duplicate rows each produce
    a result. Long texts are scanned in full, null ids are kept, other columns are ignored, and
    empty input returns an empty result.
    """
    return report_findings(docs, build_secret_scanner(identifiers, rule))


def build_secret_scanner(
    identifiers: Sequence[str] = (), rule: NoveltyRule = NoveltyRule()
) -> Scanner:
    """Build the scanner used by `find_secrets`, which can also be used to mask its findings."""
    words = [*reversed(identifiers), *COMMON_IDENTIFIERS, *_KEYBOARD_RUNS]
    case_variants = (
        "_".join(words).upper(),
        "".join(map(str.title, words)),
        "_".join(words),
    )
    dict_content = "\n".join(case_variants).encode()

    def scan(texts: pa.Array) -> list[Sequence[Finding]]:
        zstd_dict = zstandard.ZstdCompressionDict(
            dict_content, zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(
            level=9, dict_data=zstd_dict, write_content_size=False
        )
        return scan_texts(
            texts, _TRIGGER, lambda text: _scan_text(text, compressor, rule)
        )

    return scan


def find_frequent_identifiers(docs: DataFrame, limit: int = 2048) -> list[str]:
    """Return the top ``limit`` identifier parts by document frequency.

    Only texts containing a sensitive keyword are counted. Tokens containing a digit are excluded
    so that a widely copied key does not end up in the dictionary.
    """

    def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int]]:
        for batch in batches:
            doc_freqs: Counter[str] = Counter()
            for _, text in iter_matching_texts(
                batch["text"], f"(?i){_SENSITIVE.pattern}"
            ):
                parts = _IDENTIFIER_PART.findall(
                    " ".join(set(_IDENTIFIER.findall(text)))
                )
                doc_freqs.update(set(map(str.lower, parts)))
            yield from doc_freqs.items()

    batch_counts = map_to_rows(
        docs.select(sanitized_text()), count_parts, "part string, texts long"
    )
    totals = (
        batch_counts.groupBy("part")
        .agg(F.sum("texts").alias("texts"))
        .filter(col("texts") > 1)
    )
    return [row.part for row in totals.orderBy(desc("texts"), "part").take(limit)]


def _scan_text(
    text: str, compressor: zstandard.ZstdCompressor, rule: NoveltyRule
) -> list[Finding]:
    findings = [
        Finding("assign", *match.span(), base=True)
        for match in _ASSIGN.finditer(text)
        if len(match[1]) >= _MIN_ASSIGNED
    ]
    for kind, pattern in _STANDALONE_PATTERNS.items():
        findings += [
            Finding(kind, *match.span(), base=True) for match in pattern.finditer(text)
        ]
    reported_mask = bytearray(len(text))
    for _, start, end, _ in findings:
        reported_mask[start:end] = b"\1" * (end - start)
    for lines in chain(_find_candidate_tokens(text, rule), _values(text, rule)):
        unreported = [
            (start, end) for start, end in lines if 0 in reported_mask[start:end]
        ]
        # Key files repeat their public parts, so a single novel line is enough to flag a key.
        single_lines = (
            [line]
            for line in unreported
            if len(lines) > 1 and _is_token(text, line, rule)
        )
        if unreported and any(
            _is_novel(text, spans, compressor, rule) for spans in (lines, *single_lines)
        ):
            findings.append(Finding("novel", lines[0][0], lines[-1][1], base=False))
    return normalize_findings(findings, KINDS)


def _build_context_mask(text: str) -> bytearray:
    """Return a mask marking the characters that are in a sensitive context."""
    mask, start, end = bytearray(len(text)), 0, 0
    while keyword := _SENSITIVE.search(text, start):
        context_start = max(text.rfind("\n", end, keyword.start()), end)
        start, end = _END_OF_CONTEXT.search(text, keyword.end()).span()
        mask[context_start:end] = b"\1" * (end - context_start)
    return mask


def _find_candidate_tokens(text: str, rule: NoveltyRule) -> Iterator[list[_Span]]:
    """Yield line spans for each long token in a sensitive context or directly after a candidate."""
    token_pattern = re.compile(f"{_KEY_CHARACTER}{{{rule.min_length},}}")
    context_mask = _build_context_mask(text)
    prev_end, end = None, 0
    while token := token_pattern.search(text, end):
        start, end = token.span()
        follows_candidate = prev_end is not None and start - prev_end <= len("\r\n")
        prefix = text[max(start - len("Bearer "), 0) : start]
        is_non_prose = end - start > _MAX_WORD_LENGTH or _VALUE_PREFIX.search(prefix)
        is_candidate = (token[0].isalpha() and is_non_prose) or _is_token(
            text, (start, end), rule
        )
        if is_candidate and (follows_candidate or context_mask[start]):
            lines = _find_wrapped_lines(text, start, end)
            yield lines
            prev_end = end = lines[-1][1]


def _values(text: str, rule: NoveltyRule) -> Iterator[list[_Span]]:
    """Yield spans of literal passwords in URLs and assignments, including those with symbols."""
    for match in chain(_URL_PASSWORD.finditer(text), _ASSIGNED_VALUE.finditer(text)):
        value = match[match.lastindex]
        span = match.span(match.lastindex)
        is_code = span[1] == match.end() and _CODE.fullmatch(value)
        is_literal = value.isascii() and not (is_code or _REFERENCE.fullmatch(value))
        if is_literal and len(value) >= rule.min_value_length:
            yield [span]


def _is_token(text: str, span: _Span, rule: NoveltyRule) -> bool:
    return span[1] - span[0] >= rule.min_length and bool(
        _MIXED_CHARACTERS.search(text, *span)
    )


def _find_wrapped_lines(text: str, start: int, end: int) -> list[_Span]:
    """Return the spans of a token and its equal-width continuation lines.

    A shorter final line is included if it looks like the end of a key.
    """
    line_start = start + 1 if text.endswith("\\n", 0, start + 1) else start
    lines = [(line_start, end)]
    width = end - line_start
    while (next_line := _NEXT_LINE.match(text, lines[-1][1])) and len(
        next_line["line"]
    ) == width:
        lines.append(next_line.span("line"))
    if next_line and len(next_line["line"]) < width:
        is_continuation = len(lines) > 1 and _MIXED_CHARACTERS.search(next_line["line"])
        if is_continuation or _END_OF_KEY.match(text, next_line.end()):
            lines.append(next_line.span("line"))
    return lines if len(lines) > 1 else [(start, end)]


def _is_novel(
    text: str,
    lines: list[_Span],
    compressor: zstandard.ZstdCompressor,
    rule: NoveltyRule,
) -> bool:
    """Return whether the joined lines add about as many compressed bytes as random characters.

    Encoding overhead can push even a short identifier up to the entropy of its alphabet. If random
    control keys in the same context show such overhead, the candidate must also add at least
    ``rule.min_entropy_share`` of the smallest size increase among those keys.
    """
    candidate = "".join(text[start:end] for start, end in lines)
    context = _get_surrounding_text(text, lines[0][0], lines[-1][1], rule.context)
    size_delta = _compressed_size_delta(candidate, context, compressor)
    length = len(candidate)
    if size_delta >= rule.min_ratio * length:
        return True
    alphabet = _infer_alphabet(candidate)
    rng = random.Random(0)
    if (
        size_delta + _HEADER_SLACK
        < rule.min_entropy_share * length * math.log2(len(alphabet)) / 8
    ):
        return False
    control_keys = (
        "".join(rng.choices(alphabet, k=length)) for _ in range(_CONTROL_KEYS)
    )
    control_deltas = [
        _compressed_size_delta(key, context, compressor) for key in control_keys
    ]
    has_overhead = max(control_deltas) >= rule.min_ratio * length
    return not has_overhead or size_delta >= rule.min_entropy_share * min(
        control_deltas
    )


def _infer_alphabet(candidate: str) -> list[str]:
    """Infer the alphabet from a long candidate's characters or a short one's character classes."""
    chars = set(candidate)
    if (
        not _MIN_ALPHABET_SIZE
        <= len(chars)
        <= len(candidate) / _ALPHABET_COVERAGE_FACTOR
    ):
        alnum_chars = set(filter(str.isalnum, chars))
        charsets = next(
            encoding
            for encoding in _ENCODINGS
            if alnum_chars.issubset("".join(encoding))
        )
        chars = chars.union(
            *(charset for charset in charsets if not chars.isdisjoint(charset))
        )
    return sorted(chars)


def _get_surrounding_text(text: str, start: int, end: int, context_size: int) -> str:
    """Return the context window without copies of the candidate, even those crossing its edges."""
    candidate = text[start:end]
    placeholder = "\0" * (end - start)
    before = text[max(start - context_size - len(placeholder), 0) : start].replace(
        candidate, placeholder
    )
    after = text[end : end + context_size + len(placeholder)].replace(
        candidate, placeholder
    )
    return (
        before[max(len(before) - context_size, 0) :] + after[:context_size]
    ).replace("\0", "")


def _compressed_size_delta(
    candidate: str, context: str, compressor: zstandard.ZstdCompressor
) -> int:
    """Return the number of bytes the candidate adds to the compressed context."""
    prefix = context.encode() + b" "
    with_candidate = compressor.compress(prefix + candidate.encode() + _PADDING)
    return len(with_candidate) - len(compressor.compress(prefix + _PADDING))
