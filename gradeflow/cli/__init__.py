"""Command-line interface for individual stages, the full pipeline and predefined queries."""

import logging
from collections.abc import Sequence

from gradeflow.cli.options import build_parser
from gradeflow.plans.full_run import StageFailedError
from gradeflow.session import build_session

log = logging.getLogger("gradeflow")
