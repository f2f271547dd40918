"""Maintain a bucketed copy of the gradebook that can be scored without shuffling the assessments.

Joining sections to assessments is the largest shuffle in the reports. It only needs to run once
between loads: both tables are written with ``bucketBy`` on the section key and registered in the
catalog, so later reports aggregate and join bucket by bucket.

The copy contains only the data needed for scoring, deduplicated to the highest grade per
assessment, so duplicate keys cannot skew a bucket. It is part of the store, so erasures cover it.
"""

import hashlib
from functools import partial

from pyspark.sql import DataFrame

from gradeflow.operators.changelog import get_stored_grades
from gradeflow.operators.scoring import Gradebook, filter_coded_sections
from gradeflow.schemas import SECTION_KEY
from gradeflow.scheme import DEFAULT_SCHEME, GradingScheme
from gradeflow.session import run_concurrently
from gradeflow.sources.buckets import compute_bucket_count
from gradeflow.sources.store import Snapshot, Store

CLUSTERED_SECTIONS = "clustered_sections"
CLUSTERED_GRADES = "clustered_grades"

_SOURCES = ("materias", "avaliacoes")
_COPIES = (CLUSTERED_SECTIONS, CLUSTERED_GRADES)
_LAYOUT = "clustering"
# Table paths cannot be escaped, so globbing is disabled to read paths like ``notes [1]`` literally.
_GLOB_PATHS_OPTION = "__globPaths__"


def cluster_gradebook(store: Store) -> Snapshot:
    """Write the bucketed copy, with at least one bucket per core, unless it is up to date."""
    draft, spark = store.draft(), store.spark
    if _is_current(draft):
        return draft.publish()
    size_bytes = sum(folder.size() for folder in draft.locations_of("avaliacoes"))
    num_buckets = max(
        compute_bucket_count(spark, size_bytes), spark.sparkContext.defaultParallelism
    )

    def write_bucketed(df: DataFrame, path: str) -> None:
        writer = df.repartition(num_buckets, *SECTION_KEY).write.bucketBy(
            num_buckets, *SECTION_KEY
        )
        writer = writer.sortBy(*SECTION_KEY).option(_GLOB_PATHS_OPTION, False)
        writer.saveAsTable(_catalog_name(path), "parquet", path=path)

    sections = filter_coded_sections(draft.read("materias")).select(
        *SECTION_KEY, "cod_disc", "disciplina"
    )
    copies = zip(
        _COPIES, (sections, get_stored_grades(draft.read("avaliacoes"))), strict=True
    )
    run_concurrently(
        spark,
        *(partial(draft.replace, name, df, save=write_bucketed) for name, df in copies),
    )
    draft.marks[_LAYOUT] = {"buckets": num_buckets, "state": _state_fingerprint(draft)}
    return draft.publish()


def get_scoring_gradebook(
    snapshot: Snapshot, scheme: GradingScheme = DEFAULT_SCHEME
) -> Gradebook:
    """Return a gradebook for scoring: the bucketed copy if up to date, else the source tables."""
    if not _is_current(snapshot):
        return Gradebook.read(snapshot, scheme)
    sections, grades = (_read_bucketed_table(snapshot, name) for name in _COPIES)
    return Gradebook(sections, grades, snapshot.read("pesos"), scheme)


def _read_bucketed_table(snapshot: Snapshot, name: str) -> DataFrame:
    """Read a bucketed table, registering it in the catalog if needed.

    Spark gets bucketing metadata only from the catalog, which may not persist across sessions.
    """
    (folder,) = map(str, snapshot.locations_of(name))
    table_name = _catalog_name(folder)
    bucket_cols = ", ".join(SECTION_KEY)
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    snapshot.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({snapshot.read(name).schema.toDDL()}) USING parquet"
        f" CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {snapshot.marks[_LAYOUT]['buckets']} BUCKETS"
        f" OPTIONS ({_GLOB_PATHS_OPTION} 'false') LOCATION '{location}'"
    )
    return snapshot.spark.table(table_name)


def _is_current(snapshot: Snapshot) -> bool:
    return _LAYOUT in snapshot.marks and snapshot.marks[_LAYOUT][
        "state"
    ] == _state_fingerprint(snapshot)


def _state_fingerprint(snapshot: Snapshot) -> str:
    """Return a hash that changes whenever a source table or bucketed copy is written."""
    return _digest(repr([snapshot.folders_of(name) for name in (*_SOURCES, *_COPIES)]))


def _catalog_name(folder: str) -> str:
    return f"gradeflow_{_digest(folder)}"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:32]
