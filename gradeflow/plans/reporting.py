"""Maintain the performance report table and export the grade sheet."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, length, lit

from gradeflow.operators.joins import (
    is_small,
    owners_in_place,
    run_partitioned_by,
    split_by_bloom_filter,
)
from gradeflow.operators.reports import (
    detail_report,
    display_headers,
    label_columns,
    performance_report,
    unlabel_columns,
)
from gradeflow.operators.scoring import Gradebook
from gradeflow.plans.clustering import get_scoring_gradebook
from gradeflow.schemas import SCORE, STUDENT_KEY
from gradeflow.scheme import DEFAULT_SCHEME, GradingScheme
from gradeflow.sources.buckets import KeySelection
from gradeflow.sources.exports import Export
from gradeflow.sources.store import Store
from gradeflow.sources.workspace import use_zstd_compression, materialize

REPORT = "performance_report"


def store_report(store: Store, scheme: GradingScheme = DEFAULT_SCHEME) -> DataFrame:
    """Compute the performance report for all students and write it to the store."""
    draft = store.draft()
    draft.replace(REPORT, performance_report(get_scoring_gradebook(draft, scheme)))
    return draft.publish().read(REPORT)


def refresh_report(
    store: Store, students: DataFrame, scheme: GradingScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Recompute scores for ``students`` and merge the changes into the stored report.

    Returns each distinct report row whose count changed, with the difference as ``delta``. Only
    the buckets of students with changed rows are rewritten.
    """
    draft = store.draft()
    selection = KeySelection(students)
    before = draft.read(REPORT)
    gradebook = Gradebook.read(draft, scheme)

    def build_report(sections: DataFrame, assessments: DataFrame) -> DataFrame:
        return performance_report(
            replace(gradebook, sections=sections, assessments=assessments)
        )

    with owners_in_place(store.spark), use_zstd_compression(store.spark):
        after = materialize(
            _run_for_students(
                selection, [gradebook.sections, gradebook.assessments], build_report
            )
        )
        changes = materialize(
            _run_for_students(selection, [before, after], row_changes)
        )
        affected = KeySelection(changes)
        updates = _run_for_students(affected, [after], lambda df: df)
        draft.merge(
            REPORT, updates, STUDENT_KEY, replacing=affected.values, within=affected
        )
    draft.publish()
    return changes


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row with a non-zero ``delta``: its count after minus before."""
    signed = before.withColumn("delta", lit(-1)).unionByName(
        after.withColumn("delta", lit(1))
    )
    deltas = signed.groupBy(*before.columns).agg(F.sum("delta").alias("delta"))
    return deltas.filter(col("delta") != 0)


def export_sheet(
    gradebook: Gradebook,
    export: Export,
    formats: Sequence[str] = ("csv",),
    by_course: bool = False,
    seal: bool = False,
) -> None:
    """Export the grade sheet with display headers, optionally partitioned by course."""
    partition_col = display_headers(gradebook.scheme)["codigo"] if by_course else None
    export.publish(
        label_columns(detail_report(gradebook), gradebook.scheme),
        formats,
        partition_col,
        seal,
    )


def read_exported_sheet(
    export: Export, file_format: str = "csv", scheme: GradingScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Read the exported grade sheet and restore its internal column names."""
    return unlabel_columns(export.read(file_format), scheme)


def compute_control_totals(
    export: Export, scheme: GradingScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Compute totals per format and course from the exported files. All formats should match."""
    sheets = (
        read_exported_sheet(export, fmt, scheme).withColumn("file_format", lit(fmt))
        for fmt in export.folders()
    )
    return (
        reduce(DataFrame.unionByName, sheets)
        .groupBy("file_format", "codigo")
        .agg(
            count("*").alias("report_rows"),
            count_if(col("status") == scheme.pass_text).alias("passed"),
            F.sum(col("nota_atual").cast(SCORE)).cast("double").alias("score_sum"),
            count("disciplina").alias("named"),
            coalesce(F.sum(length("disciplina")), lit(0)).alias("name_chars"),
        )
    )


def _run_for_students(
    students: KeySelection,
    tables: Sequence[DataFrame],
    transform: Callable[..., DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the rows for ``students``.

    Large inputs go through `run_partitioned_by` after a Bloom filter drops most other rows.
    """
    join_key = students.column

    def run_with_filter(_: DataFrame, *dfs: DataFrame) -> DataFrame:
        return transform(*map(students.narrow, dfs))

    def run_copartitioned(keys_df: DataFrame, *dfs: DataFrame) -> DataFrame:
        # Use an inner join because Spark would push a semi join below the shuffle by student.
        keys_df = keys_df.hint("shuffle_hash")
        return transform(
            *(df.join(keys_df, join_key).select(*df.columns) for df in dfs)
        )

    if all(map(is_small, tables)):
        return run_with_filter(students.values, *tables)
    candidates = (
        split_by_bloom_filter(df, students.values, [join_key])[0] for df in tables
    )
    return run_partitioned_by(
        join_key,
        [students.values, *candidates],
        run_copartitioned,
        run_with_filter,
        sized_by=tables,
    )
