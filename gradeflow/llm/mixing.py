"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source with a sampling rate of 2.3 contributes two guaranteed copies of every document. For the
remaining 0.3, each document gets an inclusion probability and is ranked by the odds of a uniform
random number divided by the odds of that probability. Documents are selected in ascending rank
order up to a fixed sample size. Sample sizes and targets are both measured in words.

Uses only built-in Spark functions and never collects a whole source into a single task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    log1p,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gradeflow.llm.corpus import KEY, WORD_PATTERN, key_columns, with_row_index
from gradeflow.operators.joins import lookup
from gradeflow.sources.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]
Preference = Callable[[Column], Column]

_UNIFORM_BITS = 52


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    preference: Preference = log1p,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Args:
        docs: documents with a ``source`` column. Null is treated as a separate source.
        weights: a mapping from source to weight, defaulting to 0; or a sequence of weights
            assigned round-robin to the sources in code point order, nulls last.
        share: the size of the mix, relative to the total word count of all documents.
        max_copies: the maximum copies per document. Each target is capped at this multiple of its
            source's size, and the excess is redistributed to the other sources by weight.
        preference: maps a document's size to a positive weight, to which its inclusion probability
            is proportional. The default slightly downweights short fragments.
        seed: the random seed. The same seed and documents always produce the same mix.

    Returns:
        One row per document: ``doc_id``, ``size`` in words, its source's ``source_size`` and
        ``target``, ``taken`` (words sampled), ``copies`` and ``source``. Each source is within half
        a document of its target. Documents without words are never sampled. Duplicate rows have
        the same rank, and the cutoff may fall between them. Null ids are kept, other columns are
        ignored, and empty input produces an empty result.
    """
    plan = _allocate_copies(
        docs, col("doc_id"), weights, share, max_copies, preference, seed
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    doc_id = col("row").alias("doc_id")
    return plan.select(
        doc_id,
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "origin.source",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    preference: Preference = log1p,
    seed: int = 0,
) -> DataFrame:
    """Return the mix described by `plan_mix`, with one row per sampled copy of each document.

    The ``copy`` column numbers the copies from 1. If the input already has a column of that name,
    it is preserved and the new one is named ``mix_copy``, then ``mix_mix_copy`` and so on.
    """
    copy_col = "copy"
    while copy_col in map(str.lower, docs.columns):
        copy_col = f"mix_{copy_col}"
    plan = _allocate_copies(
        docs, struct("*"), weights, share, max_copies, preference, seed
    )
    copy_number = explode(sequence(lit(1), col("copies"))).alias(copy_col)
    return plan.filter(col("copies") > 0).select("row.*", copy_number)


def _allocate_copies(
    docs: DataFrame,
    payload: Column,
    weights: Weights,
    share: float,
    max_copies: int,
    preference: Preference,
    seed: int,
) -> DataFrame:
    """Compute ``copies`` for each document, passing ``payload`` through as ``row``."""
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    sized = materialize(
        docs.select(*key_columns(), source_key, size, payload.alias("row"))
    )
    sized = sized.withColumn("liking", when(col("size") > 0, preference(col("size"))))
    source_stats = sized.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        F.sum(col("size") * col("liking")).alias("liked_size"),
        ceil(sqrt(count("*"))).alias("bins"),
    )
    targets = _with_targets(
        materialize(_with_weights(source_stats, weights)), share, max_copies
    )
    return _take_best_ranks(_with_ranks(lookup(sized, targets, ["origin"]), seed))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be at least one weight, and no negative one")
    source = col("origin.source")
    weight_array = lit([float(value) for value in values])
    if isinstance(weights, Mapping):
        source_keys = [
            struct(lit(name).cast("string").alias("source")) for name in weights
        ]
        index = array_position(array(*source_keys), col("origin")) - 1
    else:
        sources = with_row_index(sources, source.asc_nulls_last(), "place")
        index = col("place") % len(values)
    weight = coalesce(get(weight_array, index.cast("int")), lit(0.0))
    return sources.withColumn("weight", weight).drop("place")


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count, redistributing capped sources' excess by weight."""
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining = F.sum(
            col("source_size") * share - when(is_capped, cap).otherwise(0.0)
        )
        next_scale = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(weight * scale, cap))
        scale = next_scale


def _with_ranks(docs: DataFrame, seed: int) -> DataFrame:
    """Add guaranteed copies as ``certain``, plus ``rank`` and ``bin`` if one more is possible."""
    rate = try_divide("target", "source_size")
    fraction = rate - floor(rate)
    probability = try_divide(
        fraction * col("source_size") * col("liking"), col("liked_size")
    )
    guaranteed_copies = coalesce(
        floor(rate) + (probability >= 1).cast("int"), lit(0)
    ).cast("int")

    bits = shiftrightunsigned(xxhash64(lit(seed), *KEY), 64 - _UNIFORM_BITS)
    uniform = (bits + 0.5) / float(1 << _UNIFORM_BITS)
    rank = when(
        (probability > 0) & (probability < 1), _odds(uniform) / _odds(probability)
    )
    # The quantile increases with rank and is roughly uniform, which keeps a source's bins balanced.
    quantile = 1 - 1 / (1 + col("rank") * _odds(fraction))
    ranked = docs.withColumns({"certain": guaranteed_copies, "rank": rank})
    return ranked.withColumn("bin", coalesce(floor(quantile * col("bins")), lit(-1)))


def _take_best_ranks(ranked: DataFrame) -> DataFrame:
    """Select whole bins while they fit the target, then individual documents from the cutoff bin.

    A source with n documents has sqrt(n) bins, which limits window partitions to about that size.
    """
    size = col("size")
    budget = col("room")
    bin_words = col("offered")
    is_ranked = col("rank").isNotNull()
    bins = ranked.groupBy("origin", "bin", "target").agg(
        F.sum(size * col("certain")).alias("given"),
        F.sum(when(is_ranked, size).otherwise(0)).alias("offered"),
    )
    source_window = Window.partitionBy("origin")
    used_words = (
        F.sum("given").over(source_window)
        + F.sum(bin_words).over(source_window.orderBy("bin"))
        - bin_words
    )
    bins = bins.select(
        "origin", "bin", "offered", (col("target") - used_words).alias("room")
    )
    joined = lookup(ranked, materialize(bins), ["origin", "bin"])

    in_cutoff_bin = is_ranked & (budget > 0) & (budget < bin_words)
    rank_window = Window.partitionBy("origin", "bin").orderBy("rank", *KEY)
    running_total = F.sum(size).over(
        rank_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    whole_bins = joined.filter(~in_cutoff_bin).withColumn(
        "drawn", is_ranked & (budget >= bin_words)
    )
    cutoff_bins = joined.filter(in_cutoff_bin).withColumn(
        "drawn", running_total - size / 2 <= budget
    )
    copies = col("certain") + col("drawn").cast("int")
    return whole_bins.unionByName(cutoff_bins).withColumn("copies", copies)


def _odds(probability: Column) -> Column:
    return try_divide(probability, 1 - probability)
