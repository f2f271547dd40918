"""Point-in-time performance reports for multiple dates, using a single shuffle of the feed.

Map-side aggregation reduces the feed to one row per section and period, holding the latest course
and the latest grade per label along with their arrival order. A running maximum over each
section's few periods then gives its state on every date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from gradeflow.functions.dates import utc_midnight
from gradeflow.functions.grading import is_passing
from gradeflow.functions.numbers import exact_mean
from gradeflow.operators.scoring import (
    Gradebook,
    filter_coded_sections,
    merge_sections,
    score_courses,
    aggregate_section_grades,
)
from gradeflow.operators.upsert import ITEM_ORDER
from gradeflow.schemas import SECTION_KEY, STUDENT_KEY
from gradeflow.scheme import grade_column


def score_timeline(
    gradebook: Gradebook, items_df: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute each course's results as of the start (UTC) of each date in ``days``.

    Each snapshot combines the stored data with the typed feed items fetched before that date.
    As in a load, the latest arrival takes precedence.
    """
    days = sorted(set(days))
    labels = gradebook.scheme.labels
    changes_df = _get_feed_changes(items_df, days, labels).unionByName(
        _get_stored_state(gradebook, days[0])
    )
    sections_df = filter_coded_sections(
        _build_daily_snapshots(changes_df, days, labels)
    )
    courses_df = merge_sections(sections_df, labels, by=[*STUDENT_KEY, "as_of"])
    return (
        score_courses(courses_df, gradebook.weights, gradebook.scheme)
        .groupBy("as_of", "cod_disc")
        .agg(
            count("*").alias("report_rows"),
            count_if(is_passing(col("score"), gradebook.scheme)).alias("passed"),
            exact_mean("score").alias("mean_score"),
        )
    )


def _versioned_value(arrival: Column, value: Column) -> Column:
    """Build a struct that sorts by arrival. Stored values have a null arrival and sort first."""
    return struct(arrival.alias("arrival"), value.alias("value"))


def _course_struct() -> Column:
    return struct("cod_disc", "disciplina")


def _arrival_sort_key(items_df: DataFrame) -> Column:
    """Encode load ID and position as one number, since a struct would force a sort aggregate.

    Uses a 64-bit integer if the feed's IDs fit, and falls back to a slower decimal otherwise.
    """
    bounds = [agg_func(name) for name in ITEM_ORDER for agg_func in (F.min, F.max)]
    min_load_id, max_load_id, min_pos, max_pos = items_df.agg(*bounds).fillna(0).first()
    num_positions = max_pos - min_pos + 1
    key_upper_bound = max(abs(min_load_id), abs(max_load_id)) * num_positions + 2**31
    key_type = "long" if key_upper_bound < 2**63 else "decimal(19,0)"
    return col("load_id").cast(key_type) * num_positions + col("pos")


def _get_feed_changes(
    items_df: DataFrame, days: Sequence[date], labels: Sequence[str]
) -> DataFrame:
    """Return the latest feed values for each section and effective date (``since``)."""
    effective_date = coalesce(
        *(when(col("fetched_at") < utc_midnight(day), day) for day in days)
    )
    dated_df = items_df.withColumns(
        {"since": effective_date, "arrival": _arrival_sort_key(items_df)}
    )

    def latest_grade(label: str) -> Column:
        arrival = when(col("prova") == label, col("arrival"))
        return _versioned_value(F.max(arrival), max_by("nota_obtida", arrival))

    return (
        dated_df.filter(col("since").isNotNull())
        .groupBy(*SECTION_KEY, "since", "cod_disc", "disciplina")
        .agg(
            _versioned_value(F.max("arrival"), _course_struct()).alias("course"),
            *(latest_grade(label).alias(grade_column(label)) for label in labels),
        )
        .drop("cod_disc", "disciplina")
    )


def _get_stored_state(gradebook: Gradebook, first_day: date) -> DataFrame:
    null_arrival = lit(None)
    courses_df = gradebook.sections.select(
        *SECTION_KEY, _versioned_value(null_arrival, _course_struct()).alias("course")
    )
    grades_df = aggregate_section_grades(
        gradebook.assessments, gradebook.scheme.labels
    ).withColumns(
        {
            name: _versioned_value(null_arrival, col(name))
            for name in map(grade_column, gradebook.scheme.labels)
        }
    )
    state_df = courses_df.unionByName(grades_df, allowMissingColumns=True)
    return state_df.withColumn("since", lit(first_day))


def _build_daily_snapshots(
    changes_df: DataFrame, days: Sequence[date], labels: Sequence[str]
) -> DataFrame:
    """Return each section's course and grades for every ``as_of`` date.

    Sections with a null ID overwrite nothing and have no grades; each contributes only its course.
    """
    has_id = col("id_turma_disc").isNotNull()
    section_window = Window.partitionBy(*SECTION_KEY, "course_if_no_id").orderBy(
        "since"
    )
    running_window = section_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    states_df = changes_df.withColumn(
        "course_if_no_id", when(~has_id, col("course.value"))
    ).select(
        *STUDENT_KEY,
        "since",
        lead("since").over(section_window).alias("until"),
        F.max("course").over(running_window)["value"].alias("course"),
        *(
            when(has_id, F.max(name).over(running_window)["value"]).alias(name)
            for name in map(grade_column, labels)
        ),
    )
    daily_df = states_df.select(
        "*", "course.*", explode(lit(list(days))).alias("as_of")
    )
    return daily_df.filter("as_of >= since AND (until IS NULL OR as_of < until)")
