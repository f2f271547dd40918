"""An append-only grade alert log that uses retractions to handle out-of-order documents."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from gradeflow.operators.changelog import (
    build_alert_changelog,
    compute_net_changes,
    get_stored_grades,
)
from gradeflow.operators.joins import lookup, semi_join
from gradeflow.operators.upsert import has_complete_key, latest
from gradeflow.schemas import ASSESSMENT_KEY, ID
from gradeflow.session import run_concurrently
from gradeflow.sources.feed import DecodedFeed
from gradeflow.sources.store import Transaction, Store
from gradeflow.sources.workspace import materialize
from gradeflow.streaming.deliveries import (
    RevokedDeliveries,
    register_deliveries,
    with_delivery_order,
)
from gradeflow.streaming.sink import publish_batches

ALERT_LOG = "alert_log"
ALERTED_PAYLOADS = "alerted_payloads"
DOCUMENT_READINGS = "document_readings"

_READING_KEY = (*ASSESSMENT_KEY, "payload_id")


def stream_alert_retractions(
    arrivals: DataFrame, store: Store, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append the alerts raised or retracted by each incoming document to ``alert_log``.

    ``arrivals`` is a stream of deliveries with the ``feed_arrivals`` schema. Within a document,
    the last item for an assessment determines its grade; see `build_alert_changelog` for what is
    logged. The baseline is the grades stored when the job first runs. The job never waits for
    missing documents, accepts arbitrarily late ones, and ignores malformed or duplicate ones.

    If batches are ordered by ``arrival_no``, the log is independent of batch boundaries. In any
    other order the log entries differ, but `get_active_alerts` returns the same result.
    """
    return publish_batches(arrivals, store, checkpoint, _append_alert_changes, interval)


def get_active_alerts(alert_log: DataFrame) -> DataFrame:
    """Return the logged alerts that have not been retracted."""
    return compute_net_changes(alert_log.drop("arrival_no")).drop("delta")


def _append_alert_changes(draft: Transaction, arrivals: DataFrame) -> None:
    def bootstrap_readings() -> None:
        if DOCUMENT_READINGS not in draft:
            grades = get_stored_grades(draft.read("avaliacoes"))
            baseline = grades.withColumn("payload_id", lit(None).cast(ID))
            draft.replace(DOCUMENT_READINGS, baseline, "id_aluno")

    decode = partial(DecodedFeed.of, with_delivery_order(arrivals))
    batch, _ = run_concurrently(draft.spark, decode, bootstrap_readings)
    items, revoked = register_deliveries(draft, ALERTED_PAYLOADS, batch)
    if revoked is not None:
        _revoke_readings(draft, revoked)
    existing = draft.read_around(DOCUMENT_READINGS, batch.students)
    readings = latest(
        items.filter(has_complete_key(ASSESSMENT_KEY)), _READING_KEY, ["pos"]
    )
    readings = draft.append(
        DOCUMENT_READINGS, readings.select(*existing.columns, "arrival_no")
    )
    existing = semi_join(existing, readings, ASSESSMENT_KEY)
    draft.append(ALERT_LOG, build_alert_changelog(existing, readings))


def _revoke_readings(draft: Transaction, revoked: RevokedDeliveries) -> None:
    """Delete revoked readings and log the inverse of the changes that re-adding them would make."""
    existing = draft.read_around(DOCUMENT_READINGS, revoked.students)
    removed = materialize(
        lookup(existing, revoked.deliveries.drop("delivery"), ["payload_id"])
    )
    draft.merge(DOCUMENT_READINGS, removed.limit(0), _READING_KEY, replacing=removed)
    remaining = draft.read_around(DOCUMENT_READINGS, revoked.students)
    affected = semi_join(remaining, removed, ASSESSMENT_KEY)
    draft.append(
        ALERT_LOG,
        build_alert_changelog(affected, removed).withColumn("delta", -col("delta")),
    )
