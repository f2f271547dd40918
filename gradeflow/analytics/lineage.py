"""Trace score components to their source records to help resolve grade disputes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from gradeflow.functions.grading import effective_grade, weight_of
from gradeflow.operators.coercion import coerce
from gradeflow.operators.scoring import Gradebook, join_assessments, join_weights
from gradeflow.operators.upsert import latest, upsert_sections
from gradeflow.schemas import ASSESSMENT_KEY, COURSE_KEY, ID, POSITION, SECTION_KEY
from gradeflow.scheme import GradingScheme, grade_column
from gradeflow.sources.feed import limit_decode_batch_size
from gradeflow.sources.sheets import WEIGHT_LAYOUT
from gradeflow.sources.workspace import materialize

# Possible sources of an assessment, from lowest to highest precedence.
ORIGINS = ("store", "feed", "correction")

_FEED_ORDER = ("payload_id", "pos")
_LINEAGE_COLUMNS = (
    "id_turma_disc",
    "prova",
    "nota_obtida",
    "origin",
    "record_id",
    "pos",
)


def score_lineage(
    gradebook: Gradebook,
    items: DataFrame,
    overrides: DataFrame,
    weight_lines: DataFrame,
) -> DataFrame:
    """Return one lineage row per score component, as if the inputs were loaded into ``gradebook``.

    ``weight_line`` is the line of the weights sheet used for the score. The selected assessment has
    the course's highest grade under the component's label or its make-up label. Ties prefer the
    component's own label, then the highest section id. ``origin`` is the source of its last write:
    the existing ``store``, a ``feed`` item (``record_id`` and ``pos`` are its payload id and
    position), or a ``correction`` (``record_id`` is its line number). A score is the sum of its
    unrounded ``points``.
    """
    scheme = gradebook.scheme
    course_cols = ["cod_disc", "disciplina"]
    with limit_decode_batch_size(items.sparkSession):
        items = materialize(
            items.select(*ASSESSMENT_KEY, *course_cols, *_FEED_ORDER, "nota_obtida")
        )
    sections = upsert_sections(
        gradebook.sections.select(*SECTION_KEY, *course_cols), items, _FEED_ORDER
    )
    section_grades = join_assessments(
        sections, _resolve_assessment_origins(gradebook, items, overrides)
    )

    label = col("prova")
    grade = col("nota_obtida")
    courses = section_grades.groupBy(*COURSE_KEY).agg(
        *(
            F.max(when(label == name, grade)).alias(grade_column(name))
            for name in scheme.labels
        ),
        array(*(_best_candidate(name, scheme) for name in scheme.components)).alias(
            "shown"
        ),
    )
    weights = coerce(weight_lines, WEIGHT_LAYOUT, col("line_no").alias("weight_line"))
    components = (
        struct(
            lit(name).alias("component"),
            *(col("shown")[index][column].alias(column) for column in _LINEAGE_COLUMNS),
            (effective_grade(name, scheme) * weight_of(name))
            .cast("double")
            .alias("points"),
        )
        for index, name in enumerate(scheme.components)
    )
    weighted_courses = join_weights(courses, weights)
    return weighted_courses.select(
        *COURSE_KEY, "weight_line", inline(array(*components))
    )


def _resolve_assessment_origins(
    gradebook: Gradebook, items: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Return each scored assessment with its origin; stored duplicates keep the highest grade."""

    def tag_origin(
        origin: str, df: DataFrame, record_id: Column, pos: Column
    ) -> DataFrame:
        return df.select(
            *ASSESSMENT_KEY,
            "nota_obtida",
            lit(origin).alias("origin"),
            lit(ORIGINS.index(origin)).alias("precedence"),
            record_id.cast(ID).alias("record_id"),
            pos.cast(POSITION).alias("pos"),
        )

    null_col = lit(None)
    writes = (
        tag_origin("store", gradebook.assessments, null_col, null_col)
        .union(tag_origin("feed", items, col("payload_id"), col("pos")))
        .union(tag_origin("correction", overrides, col("line_no"), null_col))
    )
    is_scored = col("id_turma_disc").isNotNull() & col("prova").isin(
        *gradebook.scheme.labels
    )
    order_cols = ["precedence", "record_id", "pos", "nota_obtida"]
    return latest(writes.filter(is_scored), ASSESSMENT_KEY, order_cols)


def _best_candidate(component: str, scheme: GradingScheme) -> Column:
    """Build an aggregate expression selecting the assessment used for a component's grade."""
    label = col("prova")
    is_candidate = label.isin(component, scheme.makeups.get(component, component))
    is_primary_label = (label == component).alias("is_own")
    sort_key = struct(
        "nota_obtida", is_primary_label, struct(*_LINEAGE_COLUMNS).alias("shown")
    )
    return F.max(when(is_candidate, sort_key))["shown"]
