"""Alerts for new and changed grades."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, xxhash64

from gradeflow.operators.joins import (
    is_small,
    bloom_semi_join,
    run_partitioned_by,
    split_by_bloom_filter,
)
from gradeflow.operators.upsert import has_complete_key
from gradeflow.schemas import ASSESSMENT_KEY, SECTION_KEY

_GRADED_KEY = (*ASSESSMENT_KEY, "nota_obtida")

# New ids come from this many interleaved sequences, each numbered independently by one task.
_ID_SERIES = 1 << 16


def detect_grade_changes(
    existing: DataFrame, updates: DataFrame, detected_at: datetime
) -> DataFrame:
    """Return an alert dated ``detected_at`` for each grade in ``updates`` but not in ``existing``.

    Withdrawn grades and rows with a null key column raise no alert. The stored table is first
    filtered to the updated grades or their sections, so a small load does not shuffle it.
    """
    graded = updates.filter(has_complete_key(_GRADED_KEY)).select(
        *_GRADED_KEY, "cod_prova"
    )
    stored = existing.filter(has_complete_key(_GRADED_KEY)).select(*_GRADED_KEY)
    if is_small(graded.select(*_GRADED_KEY)):
        new_grades = _find_new_grades(
            graded, bloom_semi_join(stored, graded, _GRADED_KEY)
        )
    else:
        candidates, _ = split_by_bloom_filter(stored, graded, SECTION_KEY)
        new_grades = run_partitioned_by(
            "id_aluno",
            [graded, candidates],
            _find_new_grades,
            sized_by=[graded, stored],
        )
    return new_grades.select(
        *ASSESSMENT_KEY,
        "cod_prova",
        col("nota_obtida").alias("nota_nova"),
        lit(detected_at).alias("data_alerta"),
    )


def with_alert_ids(
    alerts: DataFrame, max_id: int, sized_by: DataFrame | None = None
) -> DataFrame:
    """Assign unique ids greater than ``max_id`` to new alerts.

    Ids have gaps, but need no global counter and are deterministic across task retries.
    Sort parallelism scales with the number of alerts, or with the number of assessments in
    ``sized_by``, which can be passed if it is cheaper to read.
    """
    series = pmod(xxhash64(*ASSESSMENT_KEY), lit(_ID_SERIES)).alias("_series")
    row_number = (
        F.row_number()
        .over(Window.partitionBy("_series").orderBy(*alerts.columns))
        .cast("long")
    )
    numbered = run_partitioned_by(
        "_series",
        [alerts.select("*", series)],
        lambda df: df.withColumn(
            "_offset", (row_number - 1) * _ID_SERIES + col("_series") + 1
        ),
        sized_by=None if sized_by is None else [sized_by.select("*", series)],
    )
    return numbered.select(
        (max_id + col("_offset")).alias("id_alerta"), *alerts.columns
    )


def _find_new_grades(graded: DataFrame, known: DataFrame) -> DataFrame:
    combined = graded.unionByName(
        known.withColumn("known", lit(1)), allowMissingColumns=True
    )
    grades = combined.groupBy(*_GRADED_KEY).agg(
        *(F.max(c).alias(c) for c in ("cod_prova", "known"))
    )
    return grades.filter(isnull("known"))
