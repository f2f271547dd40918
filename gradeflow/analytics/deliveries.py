"""Audit deliveries from an unreliable relay and identify documents that need to be resent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    sha2,
    struct,
    unhex,
    when,
)

from gradeflow.operators.joins import lookup
from gradeflow.sources.feed import limit_decode_batch_size, parse_payloads
from gradeflow.sources.workspace import materialize


def audit_deliveries(arrivals: DataFrame) -> DataFrame:
    """Return each delivery's ``outcome`` and its document's ``counted_arrival_no``, if any.

    The valid delivery with the lowest ``arrival_no`` is ``counted``, matching the streaming jobs,
    which silently drop later ones. A later valid delivery is a ``repeat`` if it has the same
    student and body, and ``conflicting`` otherwise. The rest are ``empty`` or ``malformed``.
    Bodies are parsed once and compared by hash, so they are never shuffled.
    """
    content = struct("id_aluno", unhex(sha2("body", 256)).alias("digest")).alias(
        "content"
    )
    id_cols = ("arrival_no", "payload_id", "id_aluno")
    with limit_decode_batch_size(arrivals.sparkSession):
        parsed = materialize(
            parse_payloads(arrivals).select(*id_cols, "verdict", content)
        )
    valid_by_payload = parsed.filter(col("verdict") == "ok").groupBy("payload_id")
    first_valid = valid_by_payload.agg(
        F.min(struct("arrival_no", "content")).alias("counted")
    )
    outcome = (
        when(col("verdict") != "ok", col("verdict"))
        .when(col("arrival_no") == col("counted.arrival_no"), "counted")
        .when(col("content") == col("counted.content"), "repeat")
        .otherwise("conflicting")
    )
    return lookup(parsed, first_valid, ["payload_id"], "left").select(
        *id_cols,
        outcome.alias("outcome"),
        col("counted.arrival_no").alias("counted_arrival_no")
    )


def build_resend_requests(audit_results: DataFrame) -> DataFrame:
    """List the documents from `audit_deliveries` that the portal should resend, with a ``reason``.

    A document is ``lost`` if all its ``deliveries`` are malformed, and ``disputed`` if its valid
    deliveries conflict, in which case the stored data depends only on arrival order.
    """
    outcome = col("outcome")
    reason = when(bool_and(outcome == "malformed"), "lost").when(
        bool_or(outcome == "conflicting"), "disputed"
    )
    documents = audit_results.groupBy("payload_id").agg(
        reason.alias("reason"),
        count("*").alias("deliveries"),
        F.max("arrival_no").alias("last_arrival_no"),
    )
    return documents.dropna(subset="reason")
