"""Reconstruct history from the item feed, since the store overwrites previous values.

All functions take typed items, which may still contain duplicate deliveries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    struct,
    when,
)

from gradeflow.functions.dates import parse_date, utc_date, utc_week
from gradeflow.functions.text import loose_text
from gradeflow.operators.joins import lookup
from gradeflow.operators.sequences import Groups, apply_per_group
from gradeflow.operators.upsert import ITEM_ORDER, has_complete_key, latest
from gradeflow.schemas import ASSESSMENT_KEY, SECTION_KEY


def grade_history(items: DataFrame) -> DataFrame:
    """Return each grade's version history: one row per run of consecutive equal values."""
    observations = items.filter(has_complete_key(ASSESSMENT_KEY)).select(
        *ASSESSMENT_KEY, *ITEM_ORDER, "fetched_at", "nota_obtida"
    )
    return apply_per_group(observations, ASSESSMENT_KEY, _build_versions)


def stale_overwrites(items: DataFrame) -> DataFrame:
    """Find grades whose stored (last to arrive) value differs from the most recently fetched."""
    last_arrived = F.max(struct(*ITEM_ORDER, "fetched_at", "nota_obtida"))
    last_fetched = F.max(struct("fetched_at", *ITEM_ORDER, "nota_obtida"))
    return (
        items.filter(has_complete_key(ASSESSMENT_KEY))
        .groupBy(*ASSESSMENT_KEY)
        .agg(last_arrived.alias("kept"), last_fetched.alias("fresh"))
        .filter(~col("kept.nota_obtida").eqNullSafe(col("fresh.nota_obtida")))
        .select(
            *ASSESSMENT_KEY,
            col("kept.load_id").alias("kept_load"),
            col("kept.nota_obtida").alias("kept_grade"),
            col("fresh.load_id").alias("fresh_load"),
            col("fresh.nota_obtida").alias("fresh_grade"),
            expr(
                "(unix_micros(fresh.fetched_at) - unix_micros(kept.fetched_at)) div 1000000"
            ).alias("seconds_stale"),
        )
    )


def vanished_assessments(items: DataFrame, assessments: DataFrame) -> DataFrame:
    """Find assessments missing from their section's latest load, which an upsert would retain."""
    last_loads = (
        items.filter(has_complete_key(SECTION_KEY))
        .groupBy(*SECTION_KEY)
        .agg(F.max("load_id").alias("last_load"))
    )
    # Stored rows have null ordering columns, so they are selected only for keys with no feed item.
    combined = items.select(*ASSESSMENT_KEY, "nota_obtida", *ITEM_ORDER).unionByName(
        assessments.select(*ASSESSMENT_KEY, "nota_obtida"), allowMissingColumns=True
    )
    merged = latest(
        combined.filter(has_complete_key(ASSESSMENT_KEY)),
        ASSESSMENT_KEY,
        [*ITEM_ORDER, "nota_obtida"],
    )
    last_seen = col("load_id")
    return (
        lookup(merged, last_loads, SECTION_KEY)
        .filter(~last_seen.eqNullSafe(col("last_load")))
        .select(
            *ASSESSMENT_KEY,
            "nota_obtida",
            "last_load",
            last_seen.alias("last_seen_load"),
        )
    )


def grading_delay(items: DataFrame) -> DataFrame:
    """Compute days from the assessment date to its first grade in the feed, per section and label.

    The delay is null for assessments that predate the feed, since earlier grading was not observed.
    """
    feed_start_date = items.agg(utc_date(F.min("fetched_at"))).scalar()
    graded_at = when(col("nota_obtida").isNotNull(), col("fetched_at"))
    assessments = (
        items.filter(has_complete_key(ASSESSMENT_KEY))
        .groupBy("id_turma_disc", "prova")
        .agg(
            count_distinct("id_aluno").alias("students"),
            F.min(parse_date(col("data_prova"))).alias("held_on"),
            utc_date(F.min(graded_at)).alias("first_graded_on"),
        )
    )
    delay = when(
        col("held_on") >= feed_start_date, datediff("first_graded_on", "held_on")
    )
    return assessments.withColumn("delay_days", delay)


def enrolment_changes(items: DataFrame, sections: DataFrame) -> DataFrame:
    """Count enrolments per course by their status before and after applying the feed."""
    state = struct("cod_disc", loose_text(col("situacao")).alias("status"))
    stored = sections.filter(has_complete_key(SECTION_KEY)).select(
        *SECTION_KEY, state.alias("stored")
    )
    updates = latest(
        items.filter(has_complete_key(SECTION_KEY)), SECTION_KEY, ITEM_ORDER
    )
    merged_state = coalesce("fed", "stored")
    return (
        stored.join(
            updates.select(*SECTION_KEY, state.alias("fed")), list(SECTION_KEY), "full"
        )
        .groupBy(
            merged_state["cod_disc"].alias("cod_disc"),
            isnull("stored").alias("is_new"),
            col("stored.status").alias("status_before"),
            merged_state["status"].alias("status_after"),
        )
        .agg(count("*").alias("enrolments"))
    )


def estimate_active_students(items: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct students who checked each course, per UTC week and cumulatively.

    Counts use HyperLogLog sketches with ``2 ** precision`` registers, giving about 1% error at the
    default precision. The cumulative count merges weekly sketches to avoid shuffling student ids.
    """
    weekly_sketches = (
        items.filter(col("cod_disc").isNotNull())
        .groupBy("cod_disc", utc_week(col("fetched_at")).alias("week_start"))
        .agg(hll_sketch_agg("id_aluno", precision).alias("sketch"))
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("cod_disc").orderBy("week_start")
    )
    return weekly_sketches.select(
        "cod_disc",
        "week_start",
        hll_sketch_estimate("sketch").alias("students"),
        hll_sketch_estimate(cumulative_sketch).alias("students_so_far"),
    )


def _build_versions(sightings: DataFrame, keys: Groups) -> DataFrame:
    grade_changed = ~col("nota_obtida").eqNullSafe(col("previous_nota_obtida"))
    version_starts = (
        keys.walk(sightings.distinct(), ITEM_ORDER, previous=["nota_obtida"])
        .filter((col("position") == 1) | grade_changed)
        .withColumnsRenamed({"position": "start", "group_size": "items"})
    )
    return keys.walk(version_starts, ITEM_ORDER, following=["load_id", "start"]).select(
        *ASSESSMENT_KEY,
        col("position").cast("int").alias("version_no"),
        "nota_obtida",
        col("load_id").alias("from_load"),
        col("next_load_id").alias("to_load"),
        col("fetched_at").alias("first_fetched_at"),
        (coalesce("next_start", col("items") + 1) - col("start")).alias("sightings"),
    )
