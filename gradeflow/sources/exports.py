"""Export reports as CSV, JSON Lines and Parquet files for downstream consumers."""

import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import islice
from pathlib import PurePosixPath

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gradeflow.session import run_concurrently, settings
from gradeflow.sources.files import StoragePath, UniqueFolder, literal_path
from gradeflow.sources.manifests import Manifests, Version
from gradeflow.sources.sheets import CSV_DIALECT
from gradeflow.sources.workspace import materialize

FORMATS = ("csv", "json", "parquet")

_FORMAT_OPTIONS = {
    "csv": {"header": True, **CSV_DIALECT},
    "json": {"ignoreNullFields": False},
    "parquet": {},
}
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MAX_SLUG_LENGTH = 40
# Spark includes the same UUID in the name of every part file from a single write.
_WRITE_ID = re.compile(r"part-\d+-([0-9a-f-]{36})")


class CorruptExportError(OSError):
    """Raised when exported files do not match the report that was written."""


class Export:
    """A report export whose current version (edition) is at the fixed path ``<root>/<format>``.

    The job writes nothing else under ``root``, so consumers can safely read every file there. Each
    edition is written to the staging folder ``backstage`` and then renamed into place, so a failed
    export leaves the previous edition readable. Files added by other writers are preserved.

    ``backstage`` must be on the same file system and defaults to ``_<name>-editions`` next to
    ``root``. Editions written by this instance are deleted when they fail or are replaced. An
    edition from an earlier run is moved to the staging folder instead, for `roll_back` to restore.
    """

    def __init__(
        self, spark: SparkSession, root: str, backstage: str | None = None
    ) -> None:
        self._spark = spark
        self._root = StoragePath(spark, root)
        parent, _, name = str(self._root).rpartition("/")
        self._editions = StoragePath(spark, backstage or f"{parent}/_{name}-editions")
        if f"{self._editions}/".startswith(f"{str(self._root).removesuffix('/')}/"):
            raise ValueError(f"name a backstage folder outside {self._root}")
        self._manifests = Manifests(spark, str(self._editions))
        self._own_writes: set[str] = set()

    def publish(
        self,
        report: DataFrame,
        formats: Sequence[str] = ("csv",),
        split_by: str | None = None,
        seal: bool = False,
    ) -> None:
        """Write ``report`` in each format, optionally partitioned by the ``split_by`` column.

        Rows are range-partitioned by output folder and row hash, so a large partition is written
        by many tasks and a small one produces a single file. If an earlier run was interrupted
        while switching editions, that switch is completed first.

        With ``seal``, the staged edition is read back and verified before publishing. If any format
        differs from the report, `CorruptExportError` is raised and the previous edition stays
        current. Otherwise the report's checksum is recorded, so `verify` can recheck it later.
        """
        if not formats or not set(formats) <= set(FORMATS):
            raise ValueError(f"formats must be among {FORMATS}, not {tuple(formats)}")
        version = self._finish_switch(self._manifests.current())
        staged = UniqueFolder(self._spark, str(self._editions), "next")
        try:
            report = materialize(report) if seal else report
            _write(report, staged, formats, split_by)
            sample_files = (next((staged / fmt).all_files(), "") for fmt in formats)
            edition = {
                "folder": staged.name,
                "schema": report.schema.jsonValue(),
                "formats": {fmt: (staged / fmt).extent() for fmt in formats},
                "writes": sorted(filter(None, map(_parse_write_id, sample_files))),
            }
            if seal:
                edition["checksum"] = _compute_checksum(report)
                self._verify(staged, edition)
            self._own_writes.update(edition["writes"])
            self._switch(
                self._manifests.publish(version, {"editions": {"next": edition}})
            )
        finally:
            staged.remove()

    def roll_back(self) -> None:
        """Restore the previous edition in place of the current one, using only renames.

        The previous edition must still be complete in the staging folder and match its checksum,
        if it has one; otherwise nothing changes. Rollback is limited to one step, so calling it
        again cannot restore the rolled-back edition, but it does complete an interrupted rollback.
        """
        version = self._manifests.current()
        if not _is_rolling_back(version):
            version = self._finish_switch(version)
            previous = version.section("editions").get("previous")
            self._require_whole(previous)
            version = self._manifests.publish(version, {"editions": {"next": previous}})
        self._switch(version)

    def path(self, file_format: str = "csv") -> str:
        """Return the output path for a format, which is stable across editions."""
        return str(self._root / file_format)

    def folders(self) -> dict[str, str]:
        """Return the `path` of each format in the current edition."""
        return {fmt: self.path(fmt) for fmt in self._current().get("formats", [])}

    def unused_folders(self) -> list[str]:
        """List replaced or incomplete editions from earlier runs, for an external retention job."""
        pending_folder = self._unfinished(self._manifests.current())
        return [
            folder for folder in self._editions.entries() if folder != pending_folder
        ]

    def read(self, file_format: str = "csv") -> DataFrame:
        """Read the current edition as published, distinguishing nulls from empty strings."""
        edition = self._current()
        if file_format not in edition.get("formats", []):
            raise FileNotFoundError(f"{self._root} holds no {file_format} export")
        return self._scan(self._root, file_format, edition)

    def verify(self) -> None:
        """Raise `CorruptExportError` if the current edition differs from its recorded checksum."""
        edition = self._current()
        if "checksum" not in edition:
            raise FileNotFoundError(f"{self._root} holds no sealed export")
        self._verify(self._root, edition)

    def _require_whole(self, edition: dict | None) -> None:
        if not edition or not (folder := self._editions / edition["folder"]).exists():
            raise FileNotFoundError(f"no earlier edition of {self._root} is kept")
        for fmt, extent in edition["formats"].items():
            if not (folder / fmt).exists() or (folder / fmt).extent() != extent:
                raise CorruptExportError(
                    f"{folder / fmt} does not have the files it once had"
                )
        if "checksum" in edition:
            self._verify(folder, edition)

    def _verify(self, folder: StoragePath, edition: dict) -> None:
        def matches_checksum(fmt: str) -> bool:
            if not (folder / fmt).exists():
                return False
            try:
                return (
                    _compute_checksum(self._scan(folder, fmt, edition))
                    == edition["checksum"]
                )
            except Py4JJavaError as error:
                if "FAILED_READ_FILE" not in str(error):
                    raise
                return False

        formats = list(edition["formats"])
        results = run_concurrently(
            self._spark, *(partial(matches_checksum, fmt) for fmt in formats)
        )
        if corrupt := [
            fmt for fmt, is_valid in zip(formats, results, strict=True) if not is_valid
        ]:
            raise CorruptExportError(
                f"{folder} differs from the report in: {', '.join(corrupt)}"
            )

    def _scan(self, folder: StoragePath, file_format: str, edition: dict) -> DataFrame:
        reader = self._spark.read.format(file_format).options(
            **_FORMAT_OPTIONS[file_format]
        )
        if file_format == "csv":
            # Unquoted empty fields are always null. A unique null sentinel keeps "" as a string.
            reader = reader.option("nullValue", uuid.uuid4().hex)
        reader = reader.schema(StructType.fromJson(edition["schema"]))
        # Cap listing parallelism; by default Spark starts one listing task per subfolder.
        with settings(
            self._spark,
            {_LISTING_PARALLELISM_CONF: self._spark.sparkContext.defaultParallelism},
        ):
            return reader.load(
                literal_path(str(folder / file_format)), recursiveFileLookup=True
            )

    def _current(self) -> dict:
        return self._manifests.current().section("editions").get("current", {})

    def _unfinished(self, version: Version) -> str | None:
        """Return the folder of a fully written edition whose switch is not yet committed."""
        edition = version.section("editions").get("next")
        return edition and str(self._editions / edition["folder"])

    def _finish_switch(self, version: Version) -> Version:
        was_interrupted = self._unfinished(version) in self._editions.entries()
        return self._switch(version) if was_interrupted else version

    def _switch(self, version: Version) -> Version:
        """Rename the pending edition into place. On failure, undo the moves and clear its entry."""
        current, edition = (
            version.section("editions").get(key, {}) for key in ("current", "next")
        )
        backup = UniqueFolder(self._spark, str(self._editions), "replaced")
        owns_current = self._own_writes.issuperset(current.get("writes", []))
        is_restorable = not (owns_current or _is_rolling_back(version))
        previous = current | {"folder": backup.name} if is_restorable else None
        with ExitStack() as undo:
            undo.callback(
                self._manifests.publish, version, {"editions": {"next": None}}
            )
            for source, target in self._moves(
                self._editions / edition["folder"], backup, current
            ):
                source.move_to(target)
                undo.callback(target.move_to, source)
            manifest_update = {
                "editions": {"current": edition, "next": None, "previous": previous}
            }
            version = self._manifests.publish(version, manifest_update)
            undo.pop_all()
        if owns_current:
            backup.remove()
        return version

    def _moves(
        self, staged: StoragePath, backup: StoragePath, current: dict
    ) -> Iterator[tuple[StoragePath, StoragePath]]:
        """Yield the (source, target) renames that switch editions.

        Each format needs two, unless its folder contains files from other writers. A full file
        listing is done only in that case, which is detected by a change in the folder's extent.
        """
        for fmt in FORMATS:
            folder, extent = self._root / fmt, current.get("formats", {}).get(fmt)
            files = (f"{fmt}/{file}" for file in folder.all_files())
            if folder.exists() and folder.extent() == extent:
                files = islice(files, 1)
            for owned_path in _find_owned_paths(list(files), current.get("writes", [])):
                yield self._root / owned_path, backup / owned_path
            if (staged / fmt).exists():
                yield from _iter_path_pairs(staged / fmt, folder)


def encode_folder_name(value: Column) -> Column:
    """Encode a value as a unique folder name that is safe on any file system.

    Short codes of uppercase letters and digits are unchanged. Any other value, such as an empty
    string or one that differs from another only in case, becomes a slug with a hash suffix.
    """
    text = value.cast("string")
    slug = regexp_replace(text, "[^A-Za-z0-9]", "_").substr(1, _MAX_SLUG_LENGTH)
    is_safe = text.rlike(rf"\A[A-Z0-9]{{1,{_MAX_SLUG_LENGTH}}}\z")
    digest = sha2(text, 256).substr(1, 16)
    return when(is_safe, text).otherwise(concat(slug, lit("-"), digest))


def _write(
    report: DataFrame, folder: StoragePath, formats: Sequence[str], split_by: str | None
) -> None:
    spark, rows, partition_columns = report.sparkSession, report, []
    if split_by:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        partition_columns = ["folder"]
        rows = rows.withColumn("folder", encode_folder_name(col(split_by)))
        rows = rows.repartitionByRange(
            num_partitions, "folder", xxhash64(*report.columns)
        )
    if len(formats) > 1:
        rows = materialize(rows)

    def write_format(fmt: str) -> None:
        writer = rows.write.format(fmt).options(
            **_FORMAT_OPTIONS[fmt], **_NO_SUCCESS_FILE
        )
        writer.partitionBy(*partition_columns).save(f"{folder}/{fmt}")

    run_concurrently(spark, *(partial(write_format, fmt) for fmt in formats))


def _compute_checksum(rows: DataFrame) -> str:
    """Compute an order-independent checksum from the row count and the sum of row hashes."""
    hashes = xxhash64(to_json(struct("*"), {"timeZone": "UTC"})).cast("decimal(28)")
    row_count, hash_sum = rows.agg(count("*"), F.sum(hashes)).first()
    return f"{row_count}:{hash_sum or 0}"


def _is_rolling_back(version: Version) -> bool:
    editions = version.section("editions")
    return bool(editions.get("next")) and editions["next"] == editions.get("previous")


def _parse_write_id(file: str) -> str | None:
    match = _WRITE_ID.search(file)
    return match[1] if match else None


def _find_owned_paths(files: Sequence[str], writes: Collection[str]) -> set[str]:
    """Find the topmost paths (subfolders or single files) containing only files from ``writes``."""
    owned = {PurePosixPath(file) for file in files if _parse_write_id(file) in writes}
    shared = {
        folder
        for file in set(map(PurePosixPath, files)) - owned
        for folder in file.parents
    }
    return {
        str(next(path for path in [*file.parents[-2::-1], file] if path not in shared))
        for file in owned
    }


def _iter_path_pairs(
    source: StoragePath, target: StoragePath
) -> Iterator[tuple[StoragePath, StoragePath]]:
    if not target.exists():
        yield source, target
        return
    for entry in source.entries():
        name = entry.rpartition("/")[2]
        yield from _iter_path_pairs(source / name, target / name)
