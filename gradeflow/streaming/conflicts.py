"""Check whether official grades confirm or contradict manual corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from gradeflow.operators.joins import lookup
from gradeflow.operators.upsert import ITEM_ORDER, has_complete_key, latest
from gradeflow.schemas import ASSESSMENT_KEY, STUDENT_KEY
from gradeflow.sources.buckets import KeySelection
from gradeflow.sources.store import Transaction, Store
from gradeflow.streaming.edits import ActiveCorrections
from gradeflow.streaming.sink import publish_item_batches

OVERRIDE_VERDICTS = "override_verdicts"
WATCHED_OVERRIDES = "watched_overrides"
PORTAL_GRADES = "portal_grades"

_COLUMNS = (*ASSESSMENT_KEY, *ITEM_ORDER, "nota_obtida")


def stream_override_conflicts(
    delivered: DataFrame,
    overrides: DataFrame | str | None,
    store: Store,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``override_verdicts`` from feed items that may arrive out of order.

    Each active correction is compared with the latest graded item for its key, once one exists.
    The job stores that item for every key, so a correction that is added or edited later gets its
    verdict immediately; see `ActiveCorrections`.
    """
    corrections = ActiveCorrections(WATCHED_OVERRIDES, overrides)

    def sync_corrections(draft: Transaction) -> None:
        changes = corrections.follow(draft)
        if changes is not None and PORTAL_GRADES in draft:
            _update_verdicts(draft, KeySelection(changes))

    return publish_item_batches(
        delivered, _COLUMNS, store, checkpoint, _apply_batch, interval, sync_corrections
    )


def _apply_batch(draft: Transaction, items: DataFrame) -> None:
    students = KeySelection(items)
    graded_items = items.filter(has_complete_key(_COLUMNS)).select(
        *_COLUMNS, lit(False).alias("is_stored")
    )
    if PORTAL_GRADES in draft:
        stored_grades = draft.read(PORTAL_GRADES, students)
        graded_items = graded_items.unionByName(
            stored_grades.withColumn("is_stored", lit(True))
        )
    updates = latest(graded_items, ASSESSMENT_KEY, [*ITEM_ORDER, "is_stored"]).filter(
        "NOT is_stored"
    )
    draft.merge(PORTAL_GRADES, updates.drop("is_stored"), ASSESSMENT_KEY)
    _update_verdicts(draft, students)


def _update_verdicts(draft: Transaction, students: KeySelection) -> None:
    grade = col("nota_obtida")
    overrides = draft.read(WATCHED_OVERRIDES, students)
    overrides = overrides.select(
        "line_no", *ASSESSMENT_KEY, grade.alias("manual_grade")
    )
    verdict = when(grade == col("manual_grade"), "confirmed").otherwise("contradicted")
    verdicts = lookup(
        draft.read(PORTAL_GRADES, students), overrides, ASSESSMENT_KEY
    ).select(
        *overrides.columns,
        grade.alias("portal_grade"),
        *ITEM_ORDER,
        verdict.alias("verdict")
    )
    draft.merge(OVERRIDE_VERDICTS, verdicts, STUDENT_KEY, students.values, students)
