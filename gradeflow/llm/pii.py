"""Detection and masking of personally identifiable information (PII), including obfuscated PII.

Email addresses, IPv4 addresses, card numbers and international phone numbers are first matched in
the raw text; these are the base findings. Transducers then normalize homoglyphs, spelled-out digits
and at/dot obfuscation. The detectors run again on the result, and their matches are mapped back to
source offsets. No shuffle is required, and run time is linear in the text length.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from gradeflow.llm.findings import (
    Finding,
    Scanner,
    normalize_findings,
    mask_findings,
    report_findings,
    scan_texts,
)
from gradeflow.llm.kernels.transducers import OBFUSCATION_PREFILTER, deobfuscate

KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_EMAIL_LOCAL_CHAR}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehinds don't affect the matches; they avoid retrying at every position of a long word.
_EMAIL_AT_WORD_START = re.compile(f"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]+)+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Common formats, used to find a number's boundaries when it is adjacent to other digits.
_CARD_LAYOUT = re.compile(
    r"(?<![0-9])(?=([0-9]{13,19}|[0-9]{4}([ -])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{5}))"
    r"(?![0-9]))"
)
_PHONE_LAYOUT = re.compile(r"\+[0-9](?:[ ().-]{0,3}[0-9]){8,14}(?=\.? )")
_CARD_DIGITS = range(12, 20)
_PHONE_DIGITS = range(9, 16)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and ``findings``, sorted by start, then in `KINDS` order.

    A finding has ``kind``, ``start`` and ``end`` in code points, and ``base``. Findings may
    overlap. Null and empty texts have none; duplicate rows each get their own result. Long texts
    are not truncated, null ids are kept, other columns are ignored, and empty input gives an empty
    result.
    """
    return report_findings(docs, _scan_batch)


def mask_personal_data(docs: DataFrame, *also: Scanner) -> DataFrame:
    """Replace each finding in the documents with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``.

    Findings from the extra scanners in ``also`` are masked in the same pass; see `mask_findings`.
    """
    return mask_findings(docs, [_scan_batch, *also])


def _scan_batch(texts: pa.Array) -> list[Sequence[Finding]]:
    return scan_texts(texts, OBFUSCATION_PREFILTER, scan_text)


def scan_text(text: str) -> list[Finding]:
    """Return the PII findings in a single text."""
    findings = list(_detect_pii(text))
    steps = deobfuscate(text)
    if steps[-1].text != text:
        for kind, start, end, _ in _detect_pii(steps[-1].text):
            for step in reversed(steps):
                start, end = step.source_span(start, end)
            findings.append(Finding(kind, start, end, base=False))
    return normalize_findings(findings, KINDS)


def _detect_pii(text: str) -> Iterator[Finding]:
    """Yield valid base pattern matches, plus card and phone numbers inside longer digit runs."""
    pos, last_at = 0, text.rfind("@")
    while pos < last_at:
        match = _EMAIL.match(text, pos) or _EMAIL_AT_WORD_START.search(text, pos)
        if not match:
            break
        yield Finding("email", *match.span(), base=True)
        pos = match.end()
    for match in _IP.finditer(text):
        if all(float(octet) <= 255 for octet in match[0].split(".")):
            yield Finding("ip", *match.span(), base=True)
    for match in _CARD.finditer(text):
        if _is_card(match[0]):
            yield Finding("card", *match.span(), base=True)
            continue
        for submatch in _CARD_LAYOUT.finditer(text, *match.span()):
            if _is_card(submatch[1]):
                yield Finding("card", *submatch.span(1), base=False)
    for match in _PHONE.finditer(text):
        if sum(map(str.isdigit, match[0])) in _PHONE_DIGITS:
            yield Finding("phone", *match.span(), base=True)
        elif submatch := _PHONE_LAYOUT.match(text, match.start()):
            yield Finding("phone", *submatch.span(), base=False)


def _is_card(number: str) -> bool:
    """Return whether the number has a valid card length and passes the Luhn check."""
    digits = number.replace(" ", "").replace("-", "")
    if len(digits) not in _CARD_DIGITS:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
