"""Grade analytics on Spark: load school grades, score courses and generate student advice."""

from gradeflow.operators.generation import CallPolicy
from gradeflow.operators.rendering import build_prompts
from gradeflow.operators.reports import detail_report, performance_report
from gradeflow.operators.scoring import Gradebook
from gradeflow.operators.upsert import (
    apply_overrides,
    upsert_assessments,
    upsert_sections,
)
from gradeflow.plans.diagnosis import diagnose
from gradeflow.plans.erasure import erase_students
from gradeflow.plans.full_run import run_all
from gradeflow.plans.load import Inputs, load
from gradeflow.plans.reporting import export_sheet
from gradeflow.plans.setup import create_tables
from gradeflow.scheme import GradingScheme
from gradeflow.session import build_session
from gradeflow.sources.exports import Export
from gradeflow.sources.store import Store
from gradeflow.streaming.ingest import ingest_items, ingest_stream

__all__ = [
    "CallPolicy",
    "Export",
    "Gradebook",
    "GradingScheme",
    "Inputs",
    "Store",
    "apply_overrides",
    "build_prompts",
    "build_session",
    "create_tables",
    "detail_report",
    "diagnose",
    "erase_students",
    "export_sheet",
    "ingest_items",
    "ingest_stream",
    "load",
    "performance_report",
    "run_all",
    "upsert_assessments",
    "upsert_sections",
]
