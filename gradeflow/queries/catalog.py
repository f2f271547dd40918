"""Registry of query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gradeflow.queries import (
    audits,
    courses,
    diagnoses,
    history,
    loading,
    models,
    reports,
    students,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        loading,
        reports,
        diagnoses,
        students,
        courses,
        history,
        audits,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}
