"""Erase student data from the store."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from gradeflow.operators.joins import lookup
from gradeflow.schemas import STUDENT_KEY
from gradeflow.session import run_concurrently
from gradeflow.sources.files import StoragePath
from gradeflow.sources.store import Snapshot, Store
from gradeflow.sources.workspace import materialize

log = logging.getLogger(__name__)

# Metadata key prefix for adopted (external) folders that an erasure left unreferenced.
_RELEASED = "released:"


class IncompleteErasureError(OSError):
    """The rows were deleted from every table, but files that may contain them still exist."""


class ErasureResult(NamedTuple):
    """The outcome of an erasure.

    Attributes:
        receipt: one row per ``table_name`` and student, with whether they were to be ``erased``,
            their ``rows_before``, and their ``rows_after`` as read back from the store.
        to_delete: unreferenced folders that may still contain erased rows. The erasure is
            complete once none remain.
    """

    receipt: DataFrame
    to_delete: list[str]

    def final_receipt(self) -> DataFrame:
        """Return the receipt, or raise `IncompleteErasureError` if folders remain to be deleted."""
        if self.to_delete:
            count = len(self.to_delete)
            raise IncompleteErasureError(
                f"the erasure is not final: {count} folders are left"
            )
        return self.receipt


def erase_students(store: Store, students: DataFrame) -> ErasureResult:
    """Atomically delete all rows for ``students`` from every table with an ``id_aluno`` column.

    Unknown and duplicate ids are harmless, and tables with no matching rows are not rewritten. The
    call is idempotent and can resume an interrupted erasure. There must be no concurrent writers.

    Earlier snapshots and transactions can no longer be read or committed afterwards. Folders from
    earlier versions and failed attempts are deleted if this ``store`` instance wrote them. The
    library never deletes files from other runs or adopted (external) files; it reports them, with
    a warning, for the operator to delete.
    """
    students, draft = (
        materialize(students.select(*STUDENT_KEY).distinct()),
        store.draft(),
    )
    table_names = [
        name for name in draft.table_names if "id_aluno" in draft.read(name).columns
    ]
    counts_before = materialize(_count_student_rows(draft, table_names, "rows_before"))

    def erase_from_table(name: str) -> None:
        df = draft.read(name)
        if not lookup(df, students, STUDENT_KEY, "semi").isEmpty():
            external_dirs = (
                f for f in draft.folders_of(name) if store.manifests.resolve(f) == f
            )
            draft.marks.update({_RELEASED + folder: folder for folder in external_dirs})
            draft.overwrite(name, lookup(df, students, STUDENT_KEY, "anti"))

    run_concurrently(
        store.spark, *(partial(erase_from_table, name) for name in table_names)
    )
    snapshot = draft.publish()
    store.manifests.withdraw_before(snapshot.version)
    released_dirs = [
        folder for key, folder in snapshot.marks.items() if key.startswith(_RELEASED)
    ]
    to_delete = store.manifests.remove_own(store.unused_folders())
    to_delete += [
        folder for folder in released_dirs if StoragePath(store.spark, folder).exists()
    ]
    if to_delete:
        log.warning(
            "Erased rows may remain in %d folders until they are deleted",
            len(to_delete),
        )

    counts_after = _count_student_rows(snapshot, table_names, "rows_after")
    counts = counts_before.join(counts_after, ["table_name", *STUDENT_KEY], "full")
    flagged = lookup(
        counts, students.withColumn("erased", lit(True)), STUDENT_KEY, "left"
    )
    defaults = {"erased": False, "rows_before": 0, "rows_after": 0}
    receipt = flagged.fillna(defaults).select("table_name", *STUDENT_KEY, *defaults)
    return ErasureResult(materialize(receipt), to_delete)


def find_former_students(
    sections: DataFrame, active_status: str = "Cursando"
) -> DataFrame:
    """Return students who have sections, but none whose status is exactly ``active_status``."""
    num_active = count_if(col("situacao") == active_status).alias("current")
    return (
        sections.groupBy(*STUDENT_KEY)
        .agg(num_active)
        .filter("current = 0")
        .select(*STUDENT_KEY)
    )


def _count_student_rows(
    snapshot: Snapshot, tables: Sequence[str], count_col: str
) -> DataFrame:
    dfs = (
        snapshot.read(t).select(lit(t).alias("table_name"), *STUDENT_KEY)
        for t in tables
    )
    grouped = reduce(DataFrame.union, dfs).groupBy("table_name", *STUDENT_KEY)
    return grouped.agg(F.count("*").alias(count_col))
