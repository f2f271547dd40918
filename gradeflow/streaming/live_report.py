"""Incrementally maintain the performance report from out-of-order feed items."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from gradeflow.operators.joins import lookup
from gradeflow.operators.scoring import Gradebook
from gradeflow.operators.upsert import ITEM_ORDER, latest
from gradeflow.schemas import ASSESSMENT_KEY, SECTION_KEY, STUDENT_KEY
from gradeflow.scheme import DEFAULT_SCHEME, GradingScheme
from gradeflow.session import run_concurrently
from gradeflow.sources.buckets import KeySelection
from gradeflow.sources.store import Transaction, Store
from gradeflow.sources.workspace import materialize
from gradeflow.streaming.edits import ActiveCorrections, MaterializedReport
from gradeflow.streaming.sink import publish_item_batches

LIVE_REPORT = "live_report"
LIVE_SECTIONS = "live_sections"
LIVE_GRADES = "live_grades"
LIVE_CORRECTIONS = "live_corrections"

# Source priority: the higher value takes precedence. Among feed rows, the latest item does.
_STORED, _FEED = range(2)
_PRECEDENCE_COLUMNS = ("source", *ITEM_ORDER)

_SECTION_COLUMNS = (*SECTION_KEY, "cod_disc", "disciplina")
_GRADE_COLUMNS = (*ASSESSMENT_KEY, "nota_obtida")


def stream_live_report(
    delivered: DataFrame,
    overrides: DataFrame | str | None,
    store: Store,
    checkpoint: str,
    interval: str | None = None,
    scheme: GradingScheme = DEFAULT_SCHEME,
) -> StreamingQuery:
    """Keep ``live_report`` in sync with the store, all items received so far and ``overrides``.

    The job maintains its own projection of sections and grades, with each row tagged by source,
    so a late-arriving older item never overwrites a newer one. Each batch rescores only its own
    students and those affected by changes to the stored weights or to ``overrides``; see
    `ActiveCorrections`. The stored sections and assessments are read when the report is first
    built.
    """
    corrections = ActiveCorrections(LIVE_CORRECTIONS, overrides)
    report = MaterializedReport(LIVE_REPORT, partial(_build_gradebook, scheme=scheme))

    def refresh_report(draft: Transaction) -> None:
        if LIVE_GRADES not in draft:
            _bootstrap_live_tables(draft, scheme)
        report.catch_up(draft, corrections.follow(draft))

    def process_batch(draft: Transaction, items: DataFrame) -> None:
        items = materialize(items)
        students = KeySelection(items)
        _merge(draft, items, students, scheme)
        report.rescore(draft, students)

    columns = [*_SECTION_COLUMNS, *_GRADE_COLUMNS, *ITEM_ORDER]
    return publish_item_batches(
        delivered, columns, store, checkpoint, process_batch, interval, refresh_report
    )


def _bootstrap_live_tables(draft: Transaction, scheme: GradingScheme) -> None:
    def read_stored(table: str, columns: tuple[str, ...]) -> DataFrame:
        return draft.read(table).select(
            *columns,
            lit(_STORED).alias("source"),
            lit(None).cast("long").alias("load_id"),
            lit(None).cast("int").alias("pos"),
        )

    grades = _deduplicate_grades(read_stored("avaliacoes", _GRADE_COLUMNS), scheme)
    run_concurrently(
        draft.spark,
        lambda: draft.replace(
            LIVE_SECTIONS, read_stored("materias", _SECTION_COLUMNS), "id_aluno"
        ),
        lambda: draft.replace(LIVE_GRADES, grades, "id_aluno"),
    )


def _merge(
    draft: Transaction, items: DataFrame, students: KeySelection, scheme: GradingScheme
) -> None:
    def build_candidates(table: str) -> DataFrame:
        existing = draft.read(table, students)
        return existing.unionByName(
            items.withColumn("source", lit(_FEED)).select(*existing.columns)
        )

    sections = _deduplicate_sections(build_candidates(LIVE_SECTIONS))
    grades = _deduplicate_grades(build_candidates(LIVE_GRADES), scheme)
    run_concurrently(
        draft.spark,
        lambda: draft.merge(
            LIVE_SECTIONS, sections, STUDENT_KEY, students.values, students
        ),
        lambda: draft.merge(
            LIVE_GRADES, grades, STUDENT_KEY, students.values, students
        ),
    )


def _build_gradebook(
    draft: Transaction, students: KeySelection | None, scheme: GradingScheme
) -> Gradebook:
    """Build the gradebook, applying corrections only at read time so they can be reverted."""
    corrected = draft.read(LIVE_CORRECTIONS, students).select(*_GRADE_COLUMNS)
    uncorrected = lookup(
        draft.read(LIVE_GRADES, students), corrected, ASSESSMENT_KEY, "anti"
    )
    grades = corrected.unionByName(uncorrected.select(*_GRADE_COLUMNS))
    return Gradebook(
        draft.read(LIVE_SECTIONS, students), grades, draft.read("pesos"), scheme
    )


def _deduplicate_sections(candidates: DataFrame) -> DataFrame:
    """Return the highest-precedence row per section.

    Sections with a null ID contribute only their course, so they are deduplicated by course.
    """
    course_if_no_id = when(
        col("id_turma_disc").isNull(), struct("cod_disc", "disciplina")
    )
    return latest(candidates, [*SECTION_KEY, course_if_no_id], _PRECEDENCE_COLUMNS)


def _deduplicate_grades(candidates: DataFrame, scheme: GradingScheme) -> DataFrame:
    """Return one row per scored assessment, using the highest grade among stored duplicates."""
    is_scored = col("id_turma_disc").isNotNull() & col("prova").isin(*scheme.labels)
    return latest(
        candidates.filter(is_scored),
        ASSESSMENT_KEY,
        [*_PRECEDENCE_COLUMNS, "nota_obtida"],
    )
