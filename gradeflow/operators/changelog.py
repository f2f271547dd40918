"""Grade alerts as a changelog, in which ``delta`` 1 raises an alert and -1 retracts it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, struct

from gradeflow.operators.insertions import find_neighbours_at_insertion
from gradeflow.operators.upsert import has_complete_key
from gradeflow.schemas import ASSESSMENT_KEY


def get_stored_grades(assessments: DataFrame) -> DataFrame:
    """Return the maximum ``nota_obtida`` per key, ignoring incomplete keys and null grades."""
    graded = assessments.filter(has_complete_key([*ASSESSMENT_KEY, "nota_obtida"]))
    return graded.groupBy(*ASSESSMENT_KEY).agg(
        F.max("nota_obtida").alias("nota_obtida")
    )


def build_alert_changelog(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the alerts raised or retracted by each incoming record.

    A record holds an assessment's ``nota_obtida`` from the document ``payload_id``; a null id
    marks the baseline grade before all documents. The ``incoming`` records are inserted among the
    ``existing`` ones in ``arrival_no`` order. An alert is active for each record whose grade is not
    null and differs from the preceding document's. A record therefore determines its own alert
    and, if it arrives late, may also raise or retract its successor's.
    """
    entry = struct("payload_id", "nota_obtida").alias("entry")
    arrival_order = coalesce("arrival_no", "payload_id").alias("turn")
    records = incoming.select(*ASSESSMENT_KEY, entry, arrival_order).unionByName(
        existing.select(*ASSESSMENT_KEY, entry), allowMissingColumns=True
    )

    def raises_alert(record_col: str, predecessor_col: str) -> Column:
        grade = col(f"{record_col}.nota_obtida")
        previous = col(f"{predecessor_col}.nota_obtida")
        return (grade.isNotNull() & ~grade.eqNullSafe(previous)).cast("int")

    entry_change = col("entry").withField("delta", raises_alert("entry", "before"))
    successor_change = col("after").withField(
        "delta", raises_alert("after", "entry") - raises_alert("after", "before")
    )
    neighbours = find_neighbours_at_insertion(records, ASSESSMENT_KEY)
    changes = neighbours.select(
        "turn", *ASSESSMENT_KEY, inline(array(entry_change, successor_change))
    )
    changelog = changes.withColumnsRenamed(
        {"turn": "arrival_no", "nota_obtida": "nota_nova"}
    )
    return changelog.filter(col("delta") != 0)


def compute_net_changes(changelog: DataFrame) -> DataFrame:
    """Sum the deltas of each distinct entry, dropping entries that net to zero."""
    totals = changelog.groupBy(*changelog.drop("delta").columns).agg(
        F.sum("delta").cast("int").alias("delta")
    )
    return totals.filter(col("delta") != 0)
