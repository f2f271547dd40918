"""Deduplicate each document's deliveries, accepting the valid one with the lowest ``arrival_no``.

The result is independent of batch boundaries. If a lower number arrives in a later batch, the
previously accepted delivery is revoked and the stream rolls back its effects. A delivery is final
only once the operator has settled it; see `settlement`.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, IntegerType

from gradeflow.operators.joins import lookup
from gradeflow.schemas import ID, build_schema
from gradeflow.sources.buckets import BucketSelection, finest_bucket_id_expr
from gradeflow.sources.feed import DecodedFeed
from gradeflow.sources.store import Transaction
from gradeflow.sources.workspace import ObservedMetrics

log = logging.getLogger(__name__)

DELIVERY_KEY = ("payload_id", "delivery")
OVERDUE_DELIVERIES = "overdue_deliveries"

_LEDGER_SCHEMA = build_schema(
    payload_id=ID,
    delivery=build_schema(arrival_no=ID, digest=ID, home=IntegerType()),
    is_settled=BooleanType(),
)


class RevokedDeliveries(NamedTuple):
    """Previously accepted deliveries that have been superseded.

    Attributes:
        deliveries: their `DELIVERY_KEY`, with the ``arrival_no`` of the replacement.
        students: the buckets holding their rows. A replacement may refer to a different student.
    """

    deliveries: DataFrame
    students: BucketSelection


class DeliveryChanges(NamedTuple):
    """The changes a batch makes to the set of accepted deliveries.

    Attributes:
        items: the typed items of the newly accepted deliveries.
        revoked: the superseded deliveries, or ``None`` if there are none (the common case).
    """

    items: DataFrame
    revoked: RevokedDeliveries | None


def with_delivery_order(payloads: DataFrame) -> DataFrame:
    """Add ``delivery``, the sort key for a document's deliveries.

    Deliveries without arrival numbers are ordered by content hash. The ``home`` field holds the
    student's bucket rather than their ID, so the delivery ledger can locate their rows without
    containing any that an erasure request would have to delete.
    """
    digest = xxhash64("id_aluno", "body").alias("digest")
    bucket_id = finest_bucket_id_expr("id_aluno").alias("home")
    return payloads.withColumn("delivery", struct("arrival_no", digest, bucket_id))


def register_deliveries(
    draft: Transaction, ledger_table: str, batch: DecodedFeed
) -> DeliveryChanges:
    """Upsert a batch's valid deliveries into ``ledger_table``, which tracks the accepted ones."""
    draft.create(ledger_table, _LEDGER_SCHEMA, bucket_by="payload_id")
    incoming = batch.rows.filter(col("pos") == 0).select(*DELIVERY_KEY)
    incoming = incoming.withColumn("is_settled", lit(False))
    existing = draft.read_around(ledger_table, batch.payloads).withColumn(
        "earlier", col("delivery")
    )
    accepted = existing.unionByName(incoming, allowMissingColumns=True).groupBy(
        "payload_id"
    )
    min_delivery = F.min("delivery")
    stored_delivery = F.min("earlier")
    is_settled = bool_or("is_settled")
    accepted = accepted.agg(
        when(is_settled, stored_delivery).otherwise(min_delivery).alias("delivery"),
        stored_delivery.alias("earlier"),
        is_settled.alias("is_settled"),
        when(is_settled & (min_delivery != stored_delivery), min_delivery).alias(
            "overdue"
        ),
    )
    accepted = accepted.withColumn(
        "is_new", ~col("delivery").eqNullSafe(col("earlier"))
    )
    is_replacement = col("delivery") != col("earlier")
    revoked_buckets = collect_set(when(is_replacement, col("earlier.home")))
    metrics = ObservedMetrics(homes=revoked_buckets, overdue=count("overdue"))
    accepted = draft.overwrite(ledger_table, metrics.on(accepted), batch.payloads)
    if metrics["overdue"]:
        log.warning(
            "%d deliveries came after their documents were settled", metrics["overdue"]
        )
        accepted_arrival_no = col("delivery.arrival_no").alias("counted_arrival_no")
        overdue = accepted.dropna(subset="overdue").select(
            "payload_id", "overdue.arrival_no", accepted_arrival_no
        )
        draft.append(OVERDUE_DELIVERIES, overdue)
    items = lookup(
        batch.items,
        accepted.filter("is_new").select(*DELIVERY_KEY),
        DELIVERY_KEY,
        "semi",
    )
    if not metrics["homes"]:
        return DeliveryChanges(items, None)
    revoked = accepted.filter(is_replacement).select(
        "payload_id", "delivery.arrival_no", col("earlier").alias("delivery")
    )
    return DeliveryChanges(
        items, RevokedDeliveries(revoked, BucketSelection("id_aluno", metrics["homes"]))
    )
