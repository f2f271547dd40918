"""CLI command handlers. Each handler's docstring is used as its help text."""

import argparse
import logging
from dataclasses import fields
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, isnull, lit

from gradeflow.clients import MODEL_NAME, MODEL_URL, DigestModel, HostedModel
from gradeflow.functions.numbers import parse_id
from gradeflow.operators.generation import CallPolicy, ClientFactory
from gradeflow.operators.rendering import DEFAULT_PROMPT, build_prompts
from gradeflow.operators.reports import performance_report
from gradeflow.operators.workbooks import student_workbooks
from gradeflow.plans.clustering import cluster_gradebook, get_scoring_gradebook
from gradeflow.plans.diagnosis import DIAGNOSES, diagnose
from gradeflow.plans.erasure import erase_students
from gradeflow.plans.full_run import run_all
from gradeflow.plans.load import LAST_FEED_COUNTS, Inputs, load
from gradeflow.plans.reporting import export_sheet, store_report
from gradeflow.plans.setup import compact_store, create_tables
from gradeflow.plans.triage import compute_urgency
from gradeflow.queries.catalog import QUERIES
from gradeflow.schemas import (
    ALERTS,
    FEED_ARRIVALS,
    FEED_ITEMS,
    STORED_TABLES,
    STUDENT_KEY,
)
from gradeflow.sources.exports import Export
from gradeflow.sources.sheets import read_sheet
from gradeflow.sources.store import Store
from gradeflow.sources.tables import TableFolder
from gradeflow.streaming.alerts import stream_grade_alerts
from gradeflow.streaming.bundles import stream_alert_bundles
from gradeflow.streaming.conflicts import stream_override_conflicts
from gradeflow.streaming.feed_health import stream_feed_health
from gradeflow.streaming.ingest import ingest_items, ingest_stream
from gradeflow.streaming.live_report import stream_live_report
from gradeflow.streaming.retractions import stream_alert_retractions
from gradeflow.streaming.settlement import compact_deliveries
from gradeflow.streaming.sink import read_parquet_stream

log = logging.getLogger(__name__)


def init_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create any tables missing from the store."""
    existing_paths = {}
    if options.adopt:
        folder = TableFolder(spark, options.adopt)
        existing_paths = {
            name: folder.path(name) for name in STORED_TABLES if name in folder
        }
        if not existing_paths:
            raise FileNotFoundError(f"there are no tables to adopt in {options.adopt}")
    store = Store(spark, options.store)
    log.info(
        "%s is at version %d", store.root, create_tables(store, existing_paths).version
    )


def load_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the feed, weights and manual overrides."""
    store = Store(spark, options.store)
    snapshot = load(store, _build_inputs(options), options.name)
    counts = ", ".join(
        f"{n} {name}" for name, n in snapshot.marks[LAST_FEED_COUNTS].items()
    )
    log.info(
        "%s is at version %d; the last load had %s",
        store.root,
        snapshot.version,
        counts,
    )


def stream_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest feed documents as they arrive."""
    store = Store(spark, options.store)
    ingest_stream(
        store,
        _build_inputs(options),
        options.checkpoint,
        options.interval,
        options.max_files,
    ).awaitTermination()


def settle_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Prune delivered items that the document stream no longer needs."""
    compaction = compact_deliveries(Store(spark, options.store), options.before)
    log.info(
        "%d of %d delivered items are kept",
        compaction.rows_after,
        compaction.rows_before,
    )


def watch_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a table from a Parquet file stream of feed items, deliveries or alerts."""
    schema = {"bundles": ALERTS, "retractions": FEED_ARRIVALS}.get(
        options.job, FEED_ITEMS
    )
    stream_df = read_parquet_stream(spark, options.inbox, schema, options.max_files)
    sink_args = (Store(spark, options.store), options.checkpoint, options.interval)
    scheme_kwargs = {"scheme": options.scheme}
    jobs = {
        "items": partial(
            ingest_items, stream_df, options.weights, options.overrides, **scheme_kwargs
        ),
        "grades": partial(stream_grade_alerts, stream_df),
        "retractions": partial(stream_alert_retractions, stream_df),
        "report": partial(
            stream_live_report, stream_df, options.overrides, **scheme_kwargs
        ),
        "health": partial(stream_feed_health, stream_df),
        "bundles": partial(stream_alert_bundles, stream_df),
        "conflicts": partial(stream_override_conflicts, stream_df, options.overrides),
    }
    jobs[options.job](*sink_args).awaitTermination()


def show_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the first rows of a stored table, or list the tables."""
    snapshot = Store(spark, options.store).snapshot()
    if options.table:
        snapshot.read(options.table).show(options.rows, truncate=False)
    else:
        print(*snapshot.table_names, sep="\n")


def report_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the performance report and show its first rows, or show one student's report."""
    store = Store(spark, options.store)
    if options.student is None:
        report_df = store_report(store, options.scheme)
    else:
        report_df = performance_report(
            get_scoring_gradebook(store.snapshot(), options.scheme)
        )
        report_df = report_df.filter(col("id_aluno") == options.student)
    report_df.orderBy("id_aluno", "cod_disc", "disciplina").show(
        options.rows, truncate=False
    )


def export_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the grade sheet and print the output paths."""
    gradebook = get_scoring_gradebook(
        Store(spark, options.store).snapshot(), options.scheme
    )
    export = Export(spark, options.to, options.backstage)
    export_sheet(gradebook, export, options.formats, options.by_course, options.seal)
    print(*export.folders().values(), sep="\n")


def verify_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Verify that an export created with --seal still contains exactly the rows written."""
    Export(spark, options.to, options.backstage).verify()
    log.info("%s is whole", options.to)


def rollback_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll back an export to its previous version and print the output paths."""
    export = Export(spark, options.to, options.backstage)
    export.roll_back()
    print(*export.folders().values(), sep="\n")


def workbook_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save one student's grade sheet as a spreadsheet file."""
    gradebook = get_scoring_gradebook(
        Store(spark, options.store).snapshot(), options.scheme
    )
    student_row = (
        student_workbooks(gradebook).filter(col("id_aluno") == options.student).first()
    )
    if student_row is None:
        raise LookupError(f"student {options.student} has no courses")
    with open(options.to, "xb") as file:
        file.write(student_row.workbook)


def diagnose_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Generate a model diagnosis for each student whose current report does not have one."""
    client_factory = _build_client_factory(spark, options)
    store = Store(spark, options.store)
    report_df = performance_report(
        get_scoring_gradebook(store.snapshot(), options.scheme)
    )
    prompts_df = build_prompts(
        report_df, options.scheme, options.prompt or DEFAULT_PROMPT
    )
    policy = _build_call_policy(options)
    table_name = _get_diagnoses_table_name(options)
    diagnoses_df = diagnose(
        store,
        prompts_df,
        client_factory,
        policy,
        table_name,
        compute_urgency(report_df),
    )
    log.info(
        "%d answered, %d failed",
        *diagnoses_df.agg(count("diagnosis"), count("error")).first(),
    )
    if student_row := diagnoses_df.filter(col("id_aluno") == options.student).first():
        print(student_row.diagnosis or student_row.error)


def run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Set up, load, report, export and diagnose, stopping at the first failure."""
    run_all(
        spark,
        _build_inputs(options),
        options.store,
        options.to,
        _build_client_factory(spark, options),
        scheme=options.scheme,
        policy=_build_call_policy(options),
        template=options.prompt or DEFAULT_PROMPT,
        diagnoses_table=_get_diagnoses_table_name(options),
        load_name=options.name,
    )


def cluster_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a bucketed copy of the gradebook, which speeds up reports until the next load."""
    cluster_gradebook(Store(spark, options.store))


def compact_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact each table's appended files and print the folders that are no longer needed."""
    store = Store(spark, options.store)
    compact_store(store)
    print(*store.unused_folders(), sep="\n")


def erase_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase students from every table. If old folders still need deleting, print them and fail."""
    raw_df = read_sheet(spark, options.students, STUDENT_KEY)
    students_df = raw_df.withColumn("id_aluno", parse_id(col("id_aluno")))
    if invalid_row := students_df.filter(isnull("id_aluno")).first():
        raise ValueError(
            f"line {invalid_row.line_no} of {options.students} holds no student id"
        )
    erasure = erase_students(Store(spark, options.store), students_df)
    if options.receipt:
        is_final = lit(not erasure.to_delete)
        erasure.receipt.withColumn("is_final", is_final).write.parquet(options.receipt)
    for folder in erasure.to_delete:
        print(folder)
    erasure.final_receipt()


def query_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query on a store or on a folder of Parquet tables."""
    result_df = QUERIES[options.query](spark, options.data)
    if options.to:
        result_df.write.parquet(options.to)
    else:
        result_df.show(options.rows, truncate=False)


def _build_inputs(options: argparse.Namespace) -> Inputs:
    return Inputs(
        **{field.name: getattr(options, field.name) for field in fields(Inputs)}
    )


def _build_client_factory(
    spark: SparkSession, options: argparse.Namespace
) -> ClientFactory:
    if options.dry_run:
        return DigestModel
    if model := HostedModel.configured(spark):
        return model.connect
    raise ValueError(f"name a model in {MODEL_URL} and {MODEL_NAME}, or pass --dry-run")


def _build_call_policy(options: argparse.Namespace) -> CallPolicy:
    policy_fields = (
        "concurrency",
        "instalments",
        "calls_per_second",
        "burst",
        "quota",
        "give_up_after",
    )
    return CallPolicy(**{name: getattr(options, name) for name in policy_fields})


def _get_diagnoses_table_name(options: argparse.Namespace) -> str:
    """Return the table name. Dry runs use their own table so real runs never reuse their output."""
    return f"dry_run_{DIAGNOSES}" if options.dry_run else DIAGNOSES
