"""Rule-based student diagnoses for schools without access to a language model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from gradeflow.analytics.students import with_outlook
from gradeflow.functions.grading import is_passing, points_missing, round_score
from gradeflow.operators.scoring import Gradebook
from gradeflow.schemas import SCORE, STUDENT_KEY


def rule_based_advice(gradebook: Gradebook) -> DataFrame:
    """Generate a ``diagnosis`` per student with an overview, risk analysis and action plan."""
    scheme, score = gradebook.scheme, col("score")
    course = concat_ws(" ", "cod_disc", "disciplina")
    risk = format_string(
        "- %s: %s so far, %s short of the pass mark.",
        course,
        score.cast("string"),
        points_missing(score, scheme).cast("string"),
    )
    required_average = ceil(F.round("needed", 6), 2).cast(SCORE).cast("string")
    action = (
        when(
            col("outlook") == "closed",
            "nothing is pending; ask about a make-up or a retake",
        )
        .when(
            col("outlook") == "out_of_reach",
            "what is pending cannot suffice; ask for help",
        )
        .otherwise(format_string("average %s in what is pending", required_average))
    )
    advice = struct(
        score,
        risk.alias("risk"),
        format_string("- %s: %s.", course, action).alias("action"),
    )
    students = (
        with_outlook(gradebook.scores(), scheme)
        .groupBy(*STUDENT_KEY)
        .agg(
            format_string(
                "%d of %d courses reach the pass mark. The mean score is %s.",
                count_if(is_passing(score, scheme)),
                count("*"),
                round_score(avg(score)).cast("string"),
            ).alias("overview"),
            sort_array(collect_set(when(~is_passing(score, scheme), advice))).alias(
                "failing"
            ),
        )
    )

    def format_section(title: str, field: str, fallback: str) -> Column:
        body = nullif(array_join(f"failing.{field}", "\n"), lit(""))
        return concat_ws("\n", lit(title), coalesce(body, lit(fallback)))

    diagnosis = concat_ws(
        "\n\n",
        concat_ws("\n", lit("Overview"), "overview"),
        format_section("Risk analysis", "risk", "No course is at risk."),
        format_section("Action plan", "action", "Carry on as before."),
    )
    return students.select(*STUDENT_KEY, diagnosis.alias("diagnosis"))
