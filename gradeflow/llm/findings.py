"""Report, mask and summarize text spans detected by scanners."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from gradeflow.llm.corpus import sanitized_text

FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int, base: boolean>>"

_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
        }
    )
)


class Finding(NamedTuple):
    """A span of code points ``[start, end)``. ``base`` is true if a plain pattern matched it."""

    kind: str
    start: int
    end: int
    base: bool


# Maps a batch of texts to the findings for each text.
Scanner = Callable[[pa.Array], list[Sequence[Finding]]]


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield (index, text) for texts matching an RE2 pattern. Only these become Python strings."""
    for index in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        yield index, texts[index].as_py()


def scan_texts(
    texts: pa.Array, prefilter: str, scan: Callable[[str], list[Finding]]
) -> list[Sequence[Finding]]:
    """Return the findings per text. ``prefilter`` must match every text ``scan`` could flag."""
    findings: list[Sequence[Finding]] = [()] * len(texts)
    for index, text in iter_matching_texts(texts, prefilter):
        findings[index] = scan(text)
    return findings


def report_findings(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """Return ``doc_id`` and the scanner's ``findings`` for each document."""

    @arrow_udf(FINDINGS_TYPE)
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scanner(texts), _ARROW_TYPE)

    return docs.select("doc_id", scan_batch(sanitized_text()).alias("findings"))


def mask_findings(docs: DataFrame, scanners: Sequence[Scanner]) -> DataFrame:
    """Run each scanner on the original text and mask all findings with `mask_text`.

    If present, ``n_chars`` is updated to the masked text's length. Texts without findings,
    including nulls, and all other columns are unchanged.
    """

    @arrow_udf("string")
    def mask_batch(texts: pa.Array) -> pa.Array:
        masked_texts: list[str | None] = [None] * len(texts)
        for index, results in enumerate(
            zip(*(scan(texts) for scan in scanners), strict=True)
        ):
            if findings := sorted(chain(*results), key=lambda finding: finding.start):
                masked_texts[index] = mask_text(texts[index].as_py(), findings)
        return pa.array(masked_texts, pa.string())

    masked_text = mask_batch(sanitized_text())
    updates = {"text": masked_text, "n_chars": length(masked_text)}
    return docs.withColumns(
        {
            name: coalesce(value.cast(docs.schema[name].dataType), name)
            for name, value in updates.items()
            if name in docs.columns
        }
    )


def normalize_findings(
    findings: Iterable[Finding], kinds: Sequence[str]
) -> list[Finding]:
    """Drop non-base findings contained in another of the same kind, and sort by start and kind."""
    deduplicated = []
    max_end = dict.fromkeys(kinds, 0)
    for finding in sorted(findings, key=lambda x: (x.start, -x.end, not x.base)):
        if finding.base or finding.end > max_end[finding.kind]:
            deduplicated.append(finding)
        max_end[finding.kind] = max(max_end[finding.kind], finding.end)
    return sorted(deduplicated, key=lambda x: (x.start, kinds.index(x.kind), x.end))


def mask_text(text: str, findings: Iterable[Finding]) -> str:
    """Replace each finding with ``[KIND]``, using one placeholder for overlapping findings."""
    parts, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def summarize_findings(scanned: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return each document's base finding counts by kind, base finding digest and all spans."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    def count_kind(kind: str) -> Column:
        return size(F.filter(base_findings, lambda x: x["kind"] == kind)).cast("long")

    base_findings = F.filter("findings", lambda x: x["base"])
    return scanned.select(
        "doc_id",
        *(count_kind(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )
