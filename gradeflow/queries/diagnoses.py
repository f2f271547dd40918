"""Student diagnoses generated by a hosted model, fixed rules, or an offline mock model."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gradeflow.analytics import advice
from gradeflow.clients import (
    RESPONSE_STORE,
    MODEL_URL,
    DigestModel,
    HostedModel,
    FlakyModel,
)
from gradeflow.operators import rendering
from gradeflow.operators.generation import CallPolicy, ClientFactory
from gradeflow.operators.reports import performance_report
from gradeflow.operators.scoring import Gradebook
from gradeflow.plans.diagnosis import diagnose, diff_diagnoses
from gradeflow.plans.triage import compute_urgency
from gradeflow.plans.updates import merge_items
from gradeflow.queries.context import gradebook, create_temp_store, table
from gradeflow.sources.store import Store
from gradeflow.sources.workspace import materialize

log = logging.getLogger(__name__)

NO_BACKOFF_POLICY = CallPolicy(wait_seconds=0)


def render_student_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each student's performance report as an aligned text table."""
    return rendering.render_tables(performance_report(gradebook(spark, data_dir)))


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the language model prompt for each student."""
    return rendering.build_prompts(performance_report(gradebook(spark, data_dir)))


def diagnose_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call a flaky model for every student and store each response or error."""
    store = create_temp_store(spark, data_dir, [])
    diagnoses = diagnose(
        store, build_prompts(spark, data_dir), FlakyModel, NO_BACKOFF_POLICY
    )
    return diagnoses.select("id_aluno", "prompt", "diagnosis", "attempts", "error")


def diagnosis_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a partially failed run, retrying only the students without a response."""
    store = create_temp_store(spark, data_dir, [])
    partial_run = diagnose(
        store, build_prompts(spark, data_dir), FlakyModel, NO_BACKOFF_POLICY
    )
    resumed_run = diagnose(store, partial_run.select("id_aluno", "prompt"), DigestModel)
    return resumed_run.select(
        "id_aluno", "diagnosis", col("run").alias("finished_in"), "total_attempts"
    )


def diagnosis_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the item feed, then regenerate diagnoses only for students whose prompt changed."""
    store = create_temp_store(spark, data_dir, ["materias", "avaliacoes", "pesos"])
    before = diagnose(store, build_prompts(spark, data_dir), DigestModel)
    merge_items(store, table(spark, data_dir, "feed_items"))
    prompts = rendering.build_prompts(
        performance_report(Gradebook.read(store.snapshot()))
    )
    return diff_diagnoses(before, diagnose(store, prompts, DigestModel))


def diagnosis_triage(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Diagnose all students over several quota-limited runs, largest point deficit first."""
    store = create_temp_store(spark, data_dir, [])
    report = materialize(performance_report(gradebook(spark, data_dir)))
    prompts = materialize(rendering.build_prompts(report))
    urgency = materialize(compute_urgency(report))
    policy = CallPolicy(quota=math.ceil(urgency.count() / runs) or 1)
    for _ in range(runs):
        diagnoses = diagnose(store, prompts, DigestModel, policy, urgency=urgency)
    return diagnoses.join(urgency, "id_aluno").select(
        "id_aluno",
        col("urgency").alias("points_missing"),
        col("run").alias("answered_in"),
        "diagnosis",
    )


def rule_based_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each student's overview, risk analysis and action plan from fixed rules."""
    return advice.rule_based_advice(gradebook(spark, data_dir))


def diagnosis_text(
    spark: SparkSession,
    data_dir: str,
    client_factory: ClientFactory | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """Generate each student's overview, risk analysis and action plan with a language model.

    Uses ``client_factory`` if given, otherwise the hosted model configured in the session.
    Responses are cached in the store at ``store_root``, falling back to
    ``spark.gradeflow.model.store`` and then the warehouse, so later runs call the model only for
    reports that have changed. If no model is configured, logs a warning and falls back to
    `rule_based_advice`. The ``written_by`` column records which was used.
    """
    if client_factory is None and (model := HostedModel.configured(spark)):
        client_factory = model.connect
    if client_factory is None:
        log.warning("%s is not set; diagnoses are written by fixed rules", MODEL_URL)
        texts = rule_based_advice(spark, data_dir).withColumn(
            "error", lit(None).cast("string")
        )
    else:
        default_root = f"{spark.conf.get('spark.sql.warehouse.dir')}/gradeflow-answers"
        store = Store(spark, store_root or spark.conf.get(RESPONSE_STORE, default_root))
        texts = diagnose(store, build_prompts(spark, data_dir), client_factory)
    author = lit("rules" if client_factory is None else "model").alias("written_by")
    return texts.select("id_aluno", "diagnosis", author, "error")
