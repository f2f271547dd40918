"""Sessionize grade alerts so that each burst is bundled into one notification."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lag, unix_micros
from pyspark.sql.streaming import StreamingQuery

from gradeflow.functions.dates import period_number
from gradeflow.operators.joins import lookup
from gradeflow.schemas import STUDENT_KEY
from gradeflow.sources.buckets import KeySelection
from gradeflow.sources.store import Transaction, Store
from gradeflow.sources.workspace import materialize
from gradeflow.streaming.sink import publish_batches

ALERT_BUNDLES = "alert_bundles"
ALERT_SLOTS = "alert_slots"

DEFAULT_SESSION_GAP = timedelta(minutes=30)
_BUNDLE_KEY = (*STUDENT_KEY, "first_at")
_SLOT_KEY = (*STUDENT_KEY, "slot")


def stream_alert_bundles(
    alerts: DataFrame,
    store: Store,
    checkpoint: str,
    interval: str | None = None,
    pause: timedelta = DEFAULT_SESSION_GAP,
) -> StreamingQuery:
    """Maintain ``alert_bundles``; an inactivity gap longer than ``pause`` starts a new bundle.

    Arbitrarily late alerts are included and may merge two bundles, which a session window with a
    watermark would not allow. A batch recomputes bundles only for its own students, starting from
    each one's earliest new alert.
    """
    timestamped_alerts = alerts.filter(col("data_alerta").isNotNull()).drop(
        "id_alerta", "cod_prova"
    )
    return publish_batches(
        timestamped_alerts,
        store,
        checkpoint,
        partial(_update_bundles, pause=pause),
        interval,
    )


def aggregate_alerts_by_slot(
    alerts: DataFrame, pause: timedelta = DEFAULT_SESSION_GAP
) -> DataFrame:
    """Aggregate timestamped alerts by student, section and slot (a tumbling window of ``pause``).

    A session gap cannot fit inside a slot, so its alerts always belong to the same bundle.
    """
    slot = period_number(col("data_alerta"), int(pause.total_seconds()))
    return alerts.groupBy(*STUDENT_KEY, slot.alias("slot"), "id_turma_disc").agg(
        F.min("data_alerta").alias("first_at"),
        F.max("data_alerta").alias("last_at"),
        count("*").alias("alerts"),
        F.min("nota_nova").alias("lowest_grade"),
    )


def sessionize_slots(
    slots: DataFrame, pause: timedelta = DEFAULT_SESSION_GAP
) -> DataFrame:
    """Sessionize the output of `aggregate_alerts_by_slot` into bundles.

    The window runs over one row per student and slot, so its size is bounded by the time range
    rather than the number of alerts.
    """
    slot_bounds = slots.groupBy(*_SLOT_KEY).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    student_window = Window.partitionBy(*STUDENT_KEY).orderBy("slot")
    gap_micros = unix_micros("first_at") - unix_micros(
        lag("last_at").over(student_window)
    )
    bundle_ids = slot_bounds.withColumn(
        "opens", gap_micros > pause // timedelta(microseconds=1)
    ).select(*_SLOT_KEY, count_if("opens").over(student_window).alias("bundle"))
    bundles = lookup(slots, bundle_ids, _SLOT_KEY).groupBy(*STUDENT_KEY, "bundle")
    return bundles.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("alerts").alias("alerts"),
        count_distinct("id_turma_disc").alias("sections"),
        F.min("lowest_grade").alias("lowest_grade"),
    ).drop("bundle")


def _update_bundles(draft: Transaction, alerts: DataFrame, pause: timedelta) -> None:
    new_slots = draft.append(
        ALERT_SLOTS, aggregate_alerts_by_slot(alerts, pause), bucket_by="id_aluno"
    )
    if ALERT_BUNDLES not in draft:
        draft.replace(
            ALERT_BUNDLES, sessionize_slots(new_slots, pause), bucket_by="id_aluno"
        )
        return

    def filter_since_earliest_start(
        df: DataFrame, reference_df: DataFrame, lookback: timedelta
    ) -> DataFrame:
        start_times = reference_df.groupBy(*STUDENT_KEY).agg(
            F.min("first_at").alias("since")
        )
        return lookup(df, start_times, STUDENT_KEY).filter(
            col("last_at") >= col("since") - lookback
        )

    students = KeySelection(new_slots)
    affected_bundles = filter_since_earliest_start(
        draft.read(ALERT_BUNDLES, students), new_slots, pause
    )
    affected_bundles = materialize(affected_bundles.select(*_BUNDLE_KEY))
    start_times = affected_bundles.union(new_slots.select(*_BUNDLE_KEY))
    slots = filter_since_earliest_start(
        draft.read(ALERT_SLOTS, students), start_times, timedelta(0)
    )
    draft.merge(
        ALERT_BUNDLES,
        sessionize_slots(slots, pause),
        _BUNDLE_KEY,
        replacing=affected_bundles,
    )
