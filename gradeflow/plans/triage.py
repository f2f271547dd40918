"""Prioritize students for model calls in runs that may not process all of them."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from gradeflow.operators.sequences import SlicedGroups
from gradeflow.schemas import SCORE, STUDENT_KEY
from gradeflow.sources.workspace import materialize


def compute_urgency(report: DataFrame) -> DataFrame:
    """Compute each student's ``urgency``: total points below the pass mark across courses."""
    shortfall = (col("meta_aprovacao") - col("nota_final_ponderada")).cast(SCORE)
    total_shortfall = F.sum(greatest(shortfall, lit(0))).cast("double")
    return report.groupBy(*STUDENT_KEY).agg(total_shortfall.alias("urgency"))


def assign_turns(queue: DataFrame, urgency: DataFrame | None = None) -> DataFrame:
    """Assign each student a consecutive, zero-based queue position as ``turn``.

    Students with the fewest ``earlier_attempts`` come first, so prompts that always fail cannot
    block the queue. Ties are broken by descending urgency (nulls last), then by ascending id. The
    sort is range-partitioned across tasks and carries only these three values, never the prompt.
    """
    keys_df = queue.select(*STUDENT_KEY, "earlier_attempts", lit(0).alias("queue"))
    if urgency is None:
        keys_df = keys_df.withColumn("slack", lit(math.inf))
    else:
        slack_df = urgency.groupBy(*STUDENT_KEY).agg(
            (-F.max("urgency").cast("double")).alias("slack")
        )
        keys_df = keys_df.join(slack_df, list(STUDENT_KEY), "left").fillna(
            {"slack": math.inf}
        )
    order_cols = ["earlier_attempts", "slack", *STUDENT_KEY]
    ranked = SlicedGroups(["queue"]).walk(materialize(keys_df), order_cols)
    return ranked.select(*STUDENT_KEY, (col("position") - 1).alias("turn"))
