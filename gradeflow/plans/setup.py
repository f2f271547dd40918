"""Create and compact the store's tables."""

from collections.abc import Mapping
from functools import partial

from gradeflow.schemas import STORED_TABLES
from gradeflow.session import run_concurrently
from gradeflow.sources.store import Snapshot, Store


def create_tables(
    store: Store, source_paths: Mapping[str, str] | None = None
) -> Snapshot:
    """Create any of the four core tables that are missing, leaving existing ones unchanged.

    A new table starts empty unless ``source_paths`` maps its name to existing Parquet files.
    """
    source_paths = source_paths or {}
    draft = store.draft()

    def create_table(name: str) -> None:
        if name in source_paths and name not in draft:
            draft.adopt(name, source_paths[name], STORED_TABLES[name])
        draft.create(name, STORED_TABLES[name])

    run_concurrently(
        store.spark, *(partial(create_table, name) for name in STORED_TABLES)
    )
    return draft.publish()


def compact_store(store: Store) -> Snapshot:
    """Compact every table that has been appended to, without changing its rows."""
    draft = store.draft()
    run_concurrently(
        store.spark, *(partial(draft.compact, name) for name in draft.table_names)
    )
    return draft.publish()
