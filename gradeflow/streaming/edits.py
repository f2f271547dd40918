"""Change detection for a stream's side inputs: the two sheets and the stored weights."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from gradeflow.operators.joins import semi_join
from gradeflow.operators.reports import performance_report
from gradeflow.operators.scoring import Gradebook
from gradeflow.operators.upsert import get_latest_overrides
from gradeflow.plans.load import optional_overrides
from gradeflow.plans.reporting import row_changes
from gradeflow.schemas import DEFAULT_STUDENT, STUDENT_KEY
from gradeflow.sources.buckets import KeySelection
from gradeflow.sources.files import StoragePath
from gradeflow.sources.sheets import OVERRIDE_LAYOUT, cast_overrides
from gradeflow.sources.store import Transaction
from gradeflow.sources.workspace import materialize


def is_new(draft: Transaction, state_key: str, state: str) -> bool:
    """Record ``state`` under ``state_key`` and return whether it differs from the previous value."""
    previous_state, draft.marks[state_key] = draft.marks.get(state_key), state
    return state != previous_state


def poll_sheet_modified(draft: Transaction, state_key: str, path: str | None) -> bool:
    """Check if a sheet was saved, created or deleted since the last poll, without parsing it."""
    return is_new(
        draft, state_key, StoragePath(draft.spark, path).fingerprint() if path else ""
    )


class ActiveCorrections:
    """A store table holding the latest correction for each complete key.

    ``source`` is either the path of the sheet, which is reloaded whenever it is saved, or a
    DataFrame of typed corrections, which is read once per stream start. While a sheet is missing
    or unreadable, the previous corrections remain active.
    """

    def __init__(
        self, table: str, source: DataFrame | str | None, student: int = DEFAULT_STUDENT
    ) -> None:
        self._table = table
        self._source = source
        self._student = student
        self._start = uuid.uuid4().hex

    def follow(self, draft: Transaction) -> DataFrame | None:
        """Sync the table from the source via `adopt` if the source may have changed."""
        if isinstance(self._source, DataFrame):
            is_first_read = is_new(draft, f"sheet:{self._table}", self._start)
            return self.adopt(draft, self._source if is_first_read else None)
        sheet_rows = self.saved_lines(draft)
        return self.adopt(
            draft, None if sheet_rows is None else cast_overrides(sheet_rows)
        )

    def saved_lines(self, draft: Transaction) -> DataFrame | None:
        """Return the sheet's rows if it was modified since the last poll and is readable."""
        if not poll_sheet_modified(draft, f"sheet:{self._table}", self._source):
            return None
        return optional_overrides(draft.spark, self._source, self._student)

    def adopt(
        self, draft: Transaction, overrides: DataFrame | None
    ) -> DataFrame | None:
        """Make typed ``overrides`` the active corrections and return the `row_changes`, if any."""
        draft.create(self._table, OVERRIDE_LAYOUT.schema)
        if overrides is None:
            return None
        latest_overrides = get_latest_overrides(overrides).select(
            *OVERRIDE_LAYOUT.schema.names
        )
        changes = materialize(row_changes(draft.read(self._table), latest_overrides))
        if changes.isEmpty():
            return None
        draft.replace(self._table, latest_overrides, bucket_by="id_aluno")
        return changes


@dataclass(frozen=True)
class MaterializedReport:
    """A stored performance report, with a gradebook loader for some or all of its students."""

    table: str
    gradebook: Callable[[Transaction, KeySelection | None], Gradebook]
    score: Callable[[Gradebook], DataFrame] = performance_report

    def rescore(self, draft: Transaction, students: KeySelection) -> None:
        """Recompute and replace the report rows for the given students."""
        report = self.score(self.gradebook(draft, students))
        draft.merge(self.table, report, STUDENT_KEY, students.values, students)

    def catch_up(self, draft: Transaction, corrections: DataFrame | None) -> None:
        """Build the report, or rescore the students affected by ``corrections`` or new weights.

        The report keeps a snapshot of the weights it was scored with, so it never mixes versions.
        """
        snapshot_table = f"{self.table}_weights"
        weights = draft.read("pesos")
        weights_changed = is_new(
            draft, f"source:{snapshot_table}", " ".join(draft.folders_of("pesos"))
        )
        if snapshot_table not in draft:
            draft.replace(snapshot_table, weights)
            draft.replace(
                self.table, self.score(self.gradebook(draft, None)), "id_aluno"
            )
            return
        affected_dfs = [] if corrections is None else [corrections]
        if weights_changed:
            weight_diff = row_changes(draft.read(snapshot_table), weights)
            sections = self.gradebook(draft, None).sections
            affected_dfs.append(semi_join(sections, weight_diff, ["cod_disc"]))
            draft.replace(snapshot_table, weights)
        if affected_dfs:
            students = reduce(
                DataFrame.union, (df.select(*STUDENT_KEY) for df in affected_dfs)
            )
            self.rescore(draft, KeySelection(students))
