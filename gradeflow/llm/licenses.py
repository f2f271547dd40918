"""Detect license notices using MinHash LSH over sliding windows.

Texts and templates are split into three-word shingles, ignoring case and punctuation. Templates are
divided into chunks of ``stride`` shingles, and texts into windows twice that size with 50% overlap,
so a copied chunk always fits within one window. A template is a candidate if one of its chunks
shares an LSH band with a window, and is then verified by its exact containment in a single passage.
Licenses in a family have similar wording, so the best match is chosen separately for each passage.

Only built-in Spark functions are used. Texts are read once and never shuffled.
"""

import json
import math
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    from_json,
    inline,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gradeflow.llm.corpus import KEY, keyed_texts
from gradeflow.llm.license_templates import TEMPLATES, Template
from gradeflow.operators.joins import lookup, semi_join
from gradeflow.sources.workspace import materialize

SHINGLE_WORDS = 3

_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
_SPDX_TAG = "SPDX-License-Identifier:"
# Matches an identifier in an SPDX expression, its optional WITH exception and the next operator.
_SPDX_OPERAND_PATTERN = (
    rf"(?i)((?:{_SPDX_TAG}|\G(?!\A))[ \t(]*[\w.+-]+(?:[ \t]+with[ \t]+[\w.+-]+)?[ \t)]+)"
    r"(?:and|or)(?=[ \t(])"
)
_HASH_BUDGET = 128
# Maximum number of words a shingle may shift in either direction and still count toward a passage.
_MAX_DRIFT = 3


class Banding(NamedTuple):
    """LSH parameters: a signature has ``bands`` bands of ``rows`` MinHash values each."""

    bands: int
    rows: int

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(similarity: float, probability: float) -> Banding:
    """Choose the most selective banding the hash budget allows, with at least one row per band.

    Sets with the given Jaccard ``similarity`` collide with at least the given ``probability``.
    """

    def build_banding(rows: int) -> Banding:
        return Banding(
            math.ceil(math.log1p(-probability) / math.log1p(-(similarity**rows))), rows
        )

    rows = 1
    while math.prod(build_banding(rows + 1)) <= _HASH_BUDGET:
        rows += 1
    return build_banding(rows)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    probability: float = 0.999,
    stride: int = 4,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``matches``, an array of (``license``, ``containment``).

    Args:
        docs: the input documents. Null, empty and very short texts match nothing, and long texts
            are searched in full. Null ids are kept, duplicate rows each get a result row, other
            columns are ignored, and empty input produces an empty result.
        templates: the license templates to search for, each at least three words long.
        min_containment: the minimum fraction of a template's shingles that a passage must contain,
            each within three words of its expected position. A passage is dropped if better matches
            from the same family cover all of it. If no shingle distinguishes its license from
            another in the family, it is reported under the family name, unless the text also
            matches a specific license of that family. Each license is reported once, with its
            highest containment, sorted by name.
        probability: the target probability of retrieving a template copied at ``min_containment``,
            even if it is the shortest one and the rest of its window is full of other license words.
        stride: the number of shingles between the starts of consecutive windows.
    """
    if not (0 < min_containment <= 1 and 0 < probability < 1 and stride >= 1):
        raise ValueError(
            "min_containment and probability must be shares, and stride positive"
        )
    template_df = _build_template_table(docs.sparkSession, templates)
    template_shingles = materialize(
        _extract_shingles(template_df, ["template", "license", "family", "generic"])
    )
    template_sizes = template_shingles.groupBy("template").agg(
        count_distinct("shingle").alias("size")
    )
    num_valid_templates, min_template_size = template_sizes.agg(
        count("*"), F.min("size")
    ).first()
    if not templates or num_valid_templates < len(templates):
        raise ValueError(
            f"there must be templates, each of at least {SHINGLE_WORDS} words"
        )
    chunk_size = min(min_template_size, stride)
    min_overlap = max(min_containment * chunk_size, 1)
    banding = choose_banding(
        min_overlap / (2 * stride + chunk_size - min_overlap), probability
    )

    vocabulary = [
        row[0] for row in template_df.select(explode(_tokenize())).distinct().collect()
    ]
    texts = keyed_texts(docs)
    doc_shingles = materialize(
        _extract_shingles(_split_spdx_expressions(texts), KEY, vocabulary)
    )
    window_id = floor(col("place") / stride)
    template_bands = _compute_lsh_bands(
        template_shingles.withColumn("window", window_id), ["template"], banding
    )
    doc_bands = _compute_lsh_bands(
        doc_shingles.withColumn("window", explode(array(window_id - 1, window_id))),
        KEY,
        banding,
    )
    lsh_candidates = lookup(
        doc_bands, materialize(template_bands.distinct()), ["band"]
    ).drop("band")

    passages = _match_passages(
        lsh_candidates,
        materialize(_build_template_steps(template_shingles)),
        doc_shingles,
        min_containment,
    )
    matches = _select_best_matches(passages)
    doc_matches = lookup(texts.drop("text"), matches, KEY, "left")
    return doc_matches.select("doc_id", coalesce("matches", array()).alias("matches"))


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    rows = [
        {"template": template_id, **template._asdict()}
        for template_id, template in enumerate(templates)
    ]
    fields = (
        "template: int, license: string, family: string, text: string, generic: boolean"
    )
    schema = f"array<struct<{fields}>>"
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(rows)), schema))
    )


def _split_spdx_expressions(texts: DataFrame) -> DataFrame:
    """Give every identifier of an SPDX expression, such as ``MIT AND GPL-3.0``, its own tag."""
    tagged_text = regexp_replace("text", _SPDX_OPERAND_PATTERN, f"$1{_SPDX_TAG}")
    has_tag = col("text").contains("SPDX") | col("text").contains("spdx")
    return texts.withColumn("text", when(has_tag, tagged_text).otherwise(col("text")))


def _tokenize() -> Column:
    return array_remove(split(lower("text"), _SEPARATOR_PATTERN), "")


def _extract_shingles(
    texts: DataFrame, key_cols: list[str], vocabulary: list[str] | None = None
) -> DataFrame:
    """Return one row per hashed ``shingle``, with its word position in ``place``.

    A shingle with an out-of-vocabulary word cannot occur in any template. Filtering it out does
    not affect containment and can only increase its window's similarity to a template chunk.
    """
    tokenized = texts.select(*key_cols, _tokenize().alias("words"))
    last_start = size("words") - SHINGLE_WORDS
    positions = explode(when(last_start >= 0, sequence(lit(0), last_start))).alias(
        "place"
    )
    exploded = tokenized.select(*key_cols, "words", positions)
    words = [col("words")[col("place") + offset] for offset in range(SHINGLE_WORDS)]
    if vocabulary is not None:
        exploded = exploded.filter(
            reduce(and_, (word.isin(vocabulary) for word in words))
        )
    return exploded.select(*key_cols, "place", xxhash64(*words).alias("shingle"))


def _compute_lsh_bands(
    shingles: DataFrame, key_cols: list[str], banding: Banding
) -> DataFrame:
    """Return one row per hashed ``band`` of each window's MinHash signature."""

    def compute_minhash(row: int) -> Column:
        seed = col("number") * banding.rows + row
        return array_min(transform("shingles", lambda shingle: xxhash64(seed, shingle)))

    windows = shingles.groupBy(*key_cols, "window").agg(
        collect_set("shingle").alias("shingles")
    )
    window_bands = windows.withColumn(
        "number", explode(sequence(lit(1), lit(banding.bands)))
    )
    return window_bands.select(
        *key_cols, xxhash64(*map(compute_minhash, range(banding.rows))).alias("band")
    )


def _build_template_steps(template_shingles: DataFrame) -> DataFrame:
    """Return each template shingle with its position (``step``), template ``length`` and ``rivals``.

    ``rivals`` lists the non-generic templates of other licenses in the family that share the shingle.
    """
    template_ref = when(~col("generic"), struct("license", "template"))
    template_refs = collect_set(template_ref).over(
        Window.partitionBy("family", "shingle")
    )
    competing_ids = F.filter(
        "holders", lambda other: other["license"] != col("license")
    )["template"]
    length = count("*").over(Window.partitionBy("template"))
    steps = template_shingles.withColumns(
        {"holders": template_refs, "length": length}
    ).withColumn("rivals", competing_ids)
    return steps.drop("holders").withColumnRenamed("place", "step")


def _match_passages(
    lsh_candidates: DataFrame,
    template_steps: DataFrame,
    doc_shingles: DataFrame,
    min_containment: float,
) -> DataFrame:
    """Return passages that meet ``min_containment`` for a candidate template.

    Each row includes the matched license and the shingle positions (``places``).
    """
    hits = lookup(doc_shingles, template_steps, ["shingle"])
    containment_agg = (size(collect_set("step")) / F.max("length")).alias("containment")
    doc_containment = hits.groupBy(*KEY, "template").agg(containment_agg)
    candidates = materialize(
        doc_containment.filter(col("containment") >= min_containment)
    )
    candidates = materialize(
        semi_join(lsh_candidates, candidates, [*KEY, "template"]).distinct()
    )

    start = col("place") - col("step")
    containment = col("containment")
    matches_other_license = (
        size(aggregate("rivals", col("rivals")[0], array_intersect)) > 0
    )
    is_ambiguous = matches_other_license & (containment < 1)
    return (
        lookup(hits, candidates, [*KEY, "template"], "semi")
        .withColumn("start", explode(sequence(start - _MAX_DRIFT, start + _MAX_DRIFT)))
        .groupBy(*KEY, "template", "license", "family", "generic", "start")
        .agg(
            containment_agg,
            collect_set("place").alias("places"),
            collect_set("rivals").alias("rivals"),
        )
        .filter(containment >= min_containment)
        .withColumn(
            "license", when(is_ambiguous, col("family")).otherwise(col("license"))
        )
        .withColumn("generic", col("generic") | is_ambiguous)
    )


def _select_best_matches(passages: DataFrame) -> DataFrame:
    """Aggregate ``matches`` per document from passages that score best in their family at some position."""
    containment = col("containment")
    family_key = [*KEY, "family"]
    return (
        passages.select(
            *family_key,
            "license",
            "generic",
            containment,
            explode("places").alias("at"),
        )
        .withColumn(
            "best", F.max(containment).over(Window.partitionBy(*family_key, "at"))
        )
        .filter(containment == col("best"))
        .groupBy(*family_key, "license", "generic")
        .agg(F.max(containment).alias("containment"))
        .withColumn(
            "only_generic", F.min("generic").over(Window.partitionBy(*family_key))
        )
        .filter(col("generic") == col("only_generic"))
        .groupBy(*KEY)
        .agg(
            sort_array(collect_list(struct("license", "containment"))).alias("matches")
        )
    )
