"""A Parquet table store with atomic multi-table commits.

A table is a list of Parquet folders, read with a plain scan. A large table that jobs merge into
is partitioned by a hash bucket of one column. A merge is an anti-join and a union that rewrites
the affected buckets and leaves the other buckets' files unchanged. Existing rows that the merge
does not affect are copied by the tasks that read them, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from gradeflow.operators.joins import bloom_anti_join
from gradeflow.session import settings
from gradeflow.sources.buckets import (
    BUCKET_COLUMN,
    KeySelection,
    BucketSelection,
    compute_bucket_count,
    bucket_id_expr,
)
from gradeflow.sources.files import StoragePath, literal_path
from gradeflow.sources.manifests import Manifests, Version
from gradeflow.sources.workspace import (
    empty_table,
    materialize,
    materialize_with_scan_limit,
)

# Session config key for the mean size below which a bucket's files are compacted, not copied.
MIN_FILE_BYTES_CONF = "spark.gradeflow.minFileBytes"
_DEFAULT_MIN_FILE_BYTES = 128 << 10

# Up to this many buckets, writing one file per task and bucket is cheaper than a shuffle.
_FEW_BUCKETS = 8
# Lets a task write to several buckets concurrently instead of sorting all its rows first.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 64}


@dataclass(frozen=True)
class _TableMetadata:
    """A table's schema and the folders of each bucket. A small table has a single bucket."""

    schema: StructType
    buckets: tuple[tuple[str, ...], ...] = ((),)
    bucket_by: str | None = None

    def to_json(self) -> dict:
        return vars(self) | {"schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, entry: dict) -> _TableMetadata:
        buckets = tuple(map(tuple, entry["buckets"]))
        return cls(StructType.fromJson(entry["schema"]), buckets, entry["bucket_by"])

    def buckets_of(
        self, selection: KeySelection | BucketSelection | None = None
    ) -> set[int]:
        if selection and selection.column == self.bucket_by:
            return selection.buckets_among(len(self.buckets))
        return set(range(len(self.buckets)))

    def folders_of(self, buckets: Iterable[int]) -> list[str]:
        return [
            folder
            for bucket_id in sorted(buckets)
            for folder in self.buckets[bucket_id]
        ]


class Store:
    """A versioned collection of tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.manifests = Manifests(spark, root)
        self.root = self.manifests.root

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables at the current version."""
        return Snapshot(self, self.manifests.current())

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table. Use a snapshot to read several consistently."""
        return self.snapshot().read(name)

    def draft(self) -> Transaction:
        """Begin a transaction for the next version."""
        return Transaction(self, self.manifests.current())

    def unused_folders(self) -> list[str]:
        """List data folders unreferenced by the current version, for the operator's retention job.

        They belong to older versions, failed writes or writes that are still in progress.
        """
        return self.manifests.folders_besides(self.snapshot().folders)


class Snapshot:
    """One version of the store. Later writes do not affect it, but an erasure makes it unreadable.

    Attributes:
        marks: small metadata values committed with the tables, such as the last micro-batch applied.
    """

    def __init__(self, store: Store, version: Version) -> None:
        self.spark = store.spark
        self.version = version.number
        self.marks: dict = dict(version.section("marks"))
        self._store, self._base = store, version
        self._tables = {
            name: _TableMetadata.from_json(entry)
            for name, entry in version.section("tables").items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def table_names(self) -> list[str]:
        """The names of all tables, sorted."""
        return sorted(self._tables)

    @property
    def folders(self) -> set[str]:
        """All data folders referenced by this snapshot."""
        return {folder for name in self._tables for folder in self.folders_of(name)}

    def folders_of(self, name: str) -> list[str]:
        """Return a table's data folders. The list changes whenever the table's rows change."""
        return sorted(chain.from_iterable(self._table(name).buckets))

    def locations_of(self, name: str) -> list[StoragePath]:
        """Return the folders from `folders_of` as resolved storage paths."""
        return list(map(self._locate, self.folders_of(name)))

    def read(self, name: str, selection: KeySelection | None = None) -> DataFrame:
        """Read a table, optionally filtered to the keys in ``selection``."""
        rows = self.read_around(name, selection)
        return selection.narrow(rows) if selection else rows

    def read_around(
        self, name: str, selection: KeySelection | BucketSelection | None
    ) -> DataFrame:
        """Read all rows of the buckets that contain the selected keys."""
        table = self._table(name)
        self._store.manifests.require_readable(self.version)
        return self._scan(table.schema, table.folders_of(table.buckets_of(selection)))

    def _table(self, name: str) -> _TableMetadata:
        if name not in self:
            raise LookupError(f"the store at {self._store.root} has no table {name}")
        return self._tables[name]

    def _locate(self, folder: str) -> StoragePath:
        return StoragePath(self.spark, self._store.manifests.resolve(folder))

    def _scan(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        """Read folders, scanning each external one separately as its partitioning may differ."""
        resolve = self._store.manifests.resolve
        external_paths = [[folder] for folder in folders if resolve(folder) == folder]
        managed_paths = [
            resolve(folder) for folder in folders if resolve(folder) != folder
        ]
        scans = [
            self.spark.read.schema(schema)
            .parquet(*map(literal_path, paths))
            .select(*schema.names)
            for paths in filter(None, [*external_paths, managed_paths])
        ]
        return (
            reduce(DataFrame.union, scans) if scans else empty_table(self.spark, schema)
        )


class Transaction(Snapshot):
    """An uncommitted version. It reads its own writes, which others cannot see until `publish`.

    Write methods return the written rows, read back from storage. Different tables may be written
    from different threads.
    """

    def base(self) -> Snapshot:
        """Return the snapshot that this transaction started from."""
        return Snapshot(self._store, self._base)

    def create(
        self, name: str, schema: StructType, bucket_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist.

        With ``bucket_by``, the table is partitioned once it grows large, so that a `KeySelection`
        on that column can prune buckets.
        """
        self._tables.setdefault(
            name, _TableMetadata(_make_nullable(schema), bucket_by=bucket_by)
        )

    def adopt(self, name: str, path: str, schema: StructType) -> None:
        """Register external Parquet files as a table. The files are never copied or modified."""
        dtypes = {
            field.name: field.dataType for field in self.spark.read.parquet(path).schema
        }
        if invalid_cols := [
            field.name for field in schema if dtypes.get(field.name) != field.dataType
        ]:
            raise ValueError(
                f"{path} cannot be table {name}: missing or mistyped columns {invalid_cols}"
            )
        self._tables[name] = _TableMetadata(
            schema, ((str(StoragePath(self.spark, path)),),)
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        bucket_by: str | None = None,
        save: Callable[[DataFrame, str], None] = lambda rows, path: rows.write.parquet(
            path
        ),
    ) -> DataFrame:
        """Replace a table's contents with ``rows``, using ``save`` to write a new folder."""
        folder = self._new_folder(name)
        save(rows, self._store.manifests.resolve(folder))
        self._tables[name] = _TableMetadata(
            _make_nullable(rows.schema), ((folder,),), bucket_by
        )
        self._spread(name)
        return self.read(name)

    def clear(self, name: str) -> None:
        """Truncate a table."""
        self._tables[name] = replace(self._table(name), buckets=((),))

    def append(
        self, name: str, rows: DataFrame, bucket_by: str | None = None
    ) -> DataFrame:
        """Append rows to a table, creating it if it does not exist.

        Extra columns are written and returned, but are not added to the table's schema.
        """
        self.create(name, rows.schema, bucket_by)
        self._conform(name, rows)
        self._spread(name)
        table = self._tables[name]
        return self._add(name, rows, table, table.buckets_of())

    def overwrite(
        self,
        name: str,
        rows: DataFrame,
        selection: KeySelection | None = None,
        unmoved: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite a table, or only the buckets that `read_around` reads for ``selection``.

        Extra columns are handled as in `append`. If the table needs more buckets, its remaining
        rows are also written and returned, with nulls in those columns. The same applies to
        ``unmoved``: existing rows to retain that have not been shuffled since they were read.
        """
        self._conform(name, rows)
        table = self._tables[name]
        affected, num_buckets = table.buckets_of(selection), self._fitting_count(table)
        copied_dfs = [] if unmoved is None else [unmoved]
        if num_buckets == len(table.buckets):
            retained = tuple(
                () if i in affected else folders
                for i, folders in enumerate(table.buckets)
            )
        else:
            copied_dfs.append(
                self._scan(
                    table.schema, table.folders_of(table.buckets_of() - affected)
                )
            )
            affected, retained = range(num_buckets), ((),) * num_buckets
        return self._add(
            name, rows, replace(table, buckets=retained), affected, copied_dfs
        )

    def merge(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        replacing: DataFrame | None = None,
        within: KeySelection | None = None,
    ) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with the same key, and return ``rows``.

        Keys containing a null never match, so those rows are always inserted. If ``replacing`` is
        given, existing rows matching its keys are deleted instead, whether or not new rows replace
        them. The table is created if needed and is partitioned by the first key column.

        The inputs are materialized first to find the affected buckets. To skip that step, pass a
        selection known to cover them as ``within``.
        """
        if name not in self:
            return self.replace(name, rows, key[0])
        bucket_by = self._tables[name].bucket_by or key[0]
        self._tables[name] = replace(self._tables[name], bucket_by=bucket_by)
        rows = self._conform(name, rows)
        rows = rows if within else materialize_with_scan_limit(rows)
        keys_df = (rows if replacing is None else replacing).select(*key)
        if not within and replacing is not None:
            keys_df = materialize(keys_df.distinct())
        if not within and bucket_by in key:
            within = KeySelection(
                rows.select(bucket_by).union(keys_df.select(bucket_by)), bucket_by
            )
        shuffled_df, unshuffled_df = bloom_anti_join(
            self.read_around(name, within), keys_df, key
        )
        self.overwrite(name, rows.unionByName(shuffled_df), within, unshuffled_df)
        return rows

    def compact(self, name: str) -> None:
        """Rewrite a table that has been appended to into fewer, larger files."""
        table = self._table(name)
        if any(len(folders) > 1 for folders in table.buckets):
            empty = replace(table, buckets=((),) * self._fitting_count(table))
            rows = self.read(name).hint("rebalance")
            self._add(name, rows, empty, empty.buckets_of(), gather=True)

    def publish(self) -> Snapshot:
        """Atomically commit this transaction's tables and marks.

        Raises:
            ConcurrentWriteError: if another job has since committed to one of the same tables.
        """
        base = self.base()
        tables = {
            name: table.to_json()
            for name, table in self._tables.items()
            if table != base._tables.get(name)
        }
        marks = {
            name: mark
            for name, mark in self.marks.items()
            if mark != base.marks.get(name)
        }
        if not (tables or marks):
            return base
        changes = {"tables": tables, "marks": marks}
        return Snapshot(self._store, self._store.manifests.publish(self._base, changes))

    def _conform(self, name: str, rows: DataFrame) -> DataFrame:
        schema = self._table(name).schema
        rows = rows.select(*schema.names)
        if rows.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{name} is {schema.simpleString()}, not {rows.schema.simpleString()}"
            )
        return rows

    def _fitting_count(self, table: _TableMetadata) -> int:
        """Estimate the target bucket count from the smaller of two buckets, in case of skew."""
        num_buckets = len(table.buckets)
        if not table.bucket_by:
            return num_buckets
        sizes = (
            sum(self._locate(f).size() for f in folders)
            for folders in table.buckets[:2]
        )
        return max(
            compute_bucket_count(self.spark, min(sizes) * num_buckets), num_buckets
        )

    def _spread(self, name: str) -> None:
        table = self._tables[name]
        if self._fitting_count(table) > len(table.buckets):
            self.overwrite(name, self.read(name).limit(0), unmoved=self.read(name))

    def _copies_would_be_tiny(
        self, table: _TableMetadata, bucket_id: int, num_buckets: int
    ) -> bool:
        """Return whether a file-by-file copy would produce small files in the given bucket."""
        folders = table.buckets[bucket_id % len(table.buckets)]
        fanout = num_buckets // len(table.buckets)
        num_files = (
            max(len(self._scan(table.schema, folders).inputFiles()), fanout) * fanout
        )
        min_file_bytes = int(
            self.spark.conf.get(MIN_FILE_BYTES_CONF, str(_DEFAULT_MIN_FILE_BYTES))
        )
        return (
            sum(self._locate(folder).size() for folder in folders)
            < num_files * min_file_bytes
        )

    def _new_folder(self, name: str) -> str:
        return self._store.manifests.new_folder(name)

    def _add(
        self,
        name: str,
        rows: DataFrame,
        table: _TableMetadata,
        target_buckets: Collection[int],
        copied_dfs: Sequence[DataFrame] = (),
        gather: bool = False,
    ) -> DataFrame:
        """Write rows that belong to ``target_buckets`` and stage ``table`` with the new folders.

        Rows are shuffled by bucket if there are many buckets, or if ``gather`` requests compaction.
        Existing rows in ``copied_dfs`` are shuffled too only if copying would produce small files.
        """
        folder = self._new_folder(name)
        num_buckets = len(table.buckets)
        path = self._locate(folder)
        gather = gather or len(target_buckets) > _FEW_BUCKETS
        if (
            gather
            and copied_dfs
            and self._copies_would_be_tiny(
                self._tables[name], min(target_buckets), num_buckets
            )
        ):
            rows, copied_dfs = _union_by_name([rows, *copied_dfs]), ()
        if len(target_buckets) == 1:
            _union_by_name([rows, *copied_dfs]).write.parquet(str(path))
            new_folders = dict.fromkeys(target_buckets, (folder,))
        else:
            bucket = bucket_id_expr(table.bucket_by, num_buckets)
            bucketed_df, *unshuffled_dfs = (
                df.withColumn(BUCKET_COLUMN, bucket) for df in (rows, *copied_dfs)
            )
            if gather:
                bucketed_df = bucketed_df.hint("rebalance", BUCKET_COLUMN)
                bucketed_df = bucketed_df.sortWithinPartitions(
                    BUCKET_COLUMN, table.bucket_by
                )
            with settings(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
                _union_by_name([bucketed_df, *unshuffled_dfs]).write.partitionBy(
                    BUCKET_COLUMN
                ).parquet(str(path))
            bucket_ids = (int(entry.rpartition("=")[2]) for entry in path.entries())
            new_folders = {i: (f"{folder}/{BUCKET_COLUMN}={i}",) for i in bucket_ids}
        buckets = tuple(
            folders + new_folders.get(i, ()) for i, folders in enumerate(table.buckets)
        )
        self._tables[name] = replace(table, buckets=buckets)
        return self._scan(rows.schema, [folder for (folder,) in new_folders.values()])


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _make_nullable(schema: StructType) -> StructType:
    return StructType([StructField(field.name, field.dataType) for field in schema])
