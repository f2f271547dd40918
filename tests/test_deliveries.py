"""Tests for the relay delivery audit. All malformed payloads are synthetic."""

from gradeflow.analytics.deliveries import audit_deliveries, build_resend_requests
from gradeflow.schemas import FEED_ARRIVALS
from tests.inbox import make_document, make_graded_item
from tests.support import make_df, values

SEVEN = make_document(make_graded_item("P1", 7))
EIGHT = make_document(make_graded_item("P1", 8))
CUT_OFF = '{"data": ['


def test_classifies_deliveries_and_requests_resend_of_disputed_or_lost_payloads(spark):
    cases = [
        (10, 1, CUT_OFF, "malformed", 2),
        (10, 1, SEVEN, "counted", 2),
        (10, 1, SEVEN, "repeat", 2),
        (20, 1, SEVEN, "counted", 4),
        (20, 1, EIGHT, "conflicting", 4),
        (20, 2, SEVEN, "conflicting", 4),
        (30, 1, CUT_OFF, "malformed", None),
        (30, 1, None, "malformed", None),
        (40, 1, CUT_OFF, "malformed", None),
        (40, 1, "{}", "empty", None),
    ]
    rows = [
        {
            "arrival_no": arrival_no,
            "payload_id": payload_id,
            "id_aluno": student_id,
            "body": body,
        }
        for arrival_no, (payload_id, student_id, body, *_) in enumerate(cases, start=1)
    ]
    audit_df = audit_deliveries(make_df(spark, FEED_ARRIVALS, reversed(rows)))
    actual = values(audit_df, "arrival_no", "outcome", "counted_arrival_no")
    assert [row[1:] for row in actual] == [case[3:] for case in cases]
    assert values(build_resend_requests(audit_df)) == [
        (20, "disputed", 3, 6),
        (30, "lost", 2, 8),
    ]


def test_empty_input_returns_no_resend_requests(spark):
    assert build_resend_requests(
        audit_deliveries(make_df(spark, FEED_ARRIVALS))
    ).isEmpty()
