"""Run the pipeline end to end."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gradeflow.operators.generation import (
    DEFAULT_POLICY,
    CallPolicy,
    ClientFactory,
    require_client,
)
from gradeflow.operators.rendering import DEFAULT_PROMPT, build_prompts
from gradeflow.operators.reports import (
    cast_decimals_to_double,
    label_columns,
    build_report_rows,
    build_sheet_rows,
)
from gradeflow.operators.scoring import Gradebook
from gradeflow.plans.diagnosis import DIAGNOSES, diagnose
from gradeflow.plans.load import Inputs, load
from gradeflow.plans.reporting import REPORT
from gradeflow.plans.setup import create_tables
from gradeflow.plans.triage import compute_urgency
from gradeflow.scheme import DEFAULT_SCHEME, GradingScheme
from gradeflow.sources.exports import Export
from gradeflow.sources.store import Store
from gradeflow.sources.workspace import materialize

log = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """A pipeline stage failed, so the downstream stages did not run."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"the {stage} stage failed: {cause}")
        self.stage = stage


def run_all(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str,
    export_root: str,
    client_factory: ClientFactory,
    *,
    scheme: GradingScheme = DEFAULT_SCHEME,
    policy: CallPolicy = DEFAULT_POLICY,
    template: str = DEFAULT_PROMPT,
    diagnoses_table: str = DIAGNOSES,
    load_name: str | None = None,
) -> DataFrame:
    """Run the setup, load, report, export and diagnosis stages and return the stored report.

    Scores are computed once after the load and reused by the three downstream stages.
    """
    require_client(client_factory)
    store = Store(spark, store_root)
    with _stage("set-up"):
        create_tables(store)
    with _stage("load"):
        load(store, inputs, load_name)
    with _stage("report"):
        draft = store.draft()
        scores = materialize(Gradebook.read(draft, scheme).scores())
        report = draft.replace(REPORT, build_report_rows(scores, scheme))
        draft.publish()
    with _stage("export"):
        sheet = cast_decimals_to_double(build_sheet_rows(scores, scheme))
        Export(spark, export_root).publish(label_columns(sheet, scheme))
    with _stage("diagnosis"):
        prompts = build_prompts(report, scheme, template)
        diagnose(
            store,
            prompts,
            client_factory,
            policy,
            diagnoses_table,
            compute_urgency(report),
        )
    return report


@contextmanager
def _stage(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise StageFailedError(name, error) from error
    log.info("The %s stage is done", name)
