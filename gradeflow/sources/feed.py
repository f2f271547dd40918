"""Readers for the grade feed, delivered as whole JSON documents or as individual items."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array_size,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    shiftright,
    struct,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from gradeflow.functions.documents import parse_document_items
from gradeflow.operators.coercion import InputLayout, coerce
from gradeflow.operators.upsert import ITEM_ORDER, last_writes, last_writes_per_owner
from gradeflow.schemas import (
    DEFAULT_STUDENT,
    FEED_PAYLOADS,
    GRADE,
    ID,
    POSITION,
    SECTION_KEY,
    TEXT,
    TIME,
    build_schema,
)
from gradeflow.session import settings
from gradeflow.sources.buckets import KeySelection, collect_bucket_ids
from gradeflow.sources.listing import list_files
from gradeflow.sources.workspace import ObservedMetrics, materialize

# Maps each JSON field of a portal item to its target column name and data type.
ITEM_FIELDS = {
    "IDTURMADISC": ("id_turma_disc", ID),
    "CODDISC": ("cod_disc", TEXT),
    "DISCIPLINA": ("disciplina", TEXT),
    "CODTURMA": ("cod_turma", TEXT),
    "SITUACAO": ("situacao", TEXT),
    "CODPROVA": ("cod_prova", ID),
    "PROVA": ("prova", TEXT),
    "ETAPA": ("etapa", TEXT),
    "VALOR": ("valor_maximo", GRADE),
    "NOTA": ("nota_obtida", GRADE),
    "DTPROVA": ("data_prova", TEXT),
}

FILE_ORDERS = ("path", "modified")

# Schema of the sort key that orders feed items from oldest to newest.
ARRIVAL_SCHEMA = build_schema(sent=build_schema(number=ID, name=TEXT), pos=POSITION)

_LOAD_BUCKETS = 1 << 21
_NUMBER_WIDTH = 20
_DECODE_BATCH_BYTES = 2 << 20

_DELIVERY_SCHEMA = build_schema(
    arrival_no=ID,
    payload_id=ID,
    id_aluno=ID,
    fetched_at=TEXT,
    body=TEXT,
    _corrupt_record=TEXT,
)
_DOCUMENT_ITEM_SCHEMA = build_schema(**dict.fromkeys(ITEM_FIELDS, TEXT))

PAYLOAD_LAYOUT = InputLayout(
    name="feed_payloads",
    schema=build_schema(
        payload_id=ID, pos=POSITION, id_aluno=ID, **dict(ITEM_FIELDS.values())
    ),
    record_id="payload_id",
    position="pos",
    renamed={column: field for field, (column, _) in ITEM_FIELDS.items()},
)

ITEM_LAYOUT = InputLayout(
    name="feed_items",
    schema=build_schema(
        load_id=ID,
        pos=POSITION,
        fetched_at=TIME,
        id_aluno=ID,
        **dict(ITEM_FIELDS.values()),
    ),
    record_id="load_id",
    position="pos",
    renamed={column: field.lower() for field, (column, _) in ITEM_FIELDS.items()},
)


@dataclass(frozen=True)
class DecodedFeed:
    """Payloads that are decoded, cast and materialized once for reuse by all steps of a load.

    Attributes:
        rows: typed output of `explode_payloads`. A ``rejected`` item keeps its raw numeric strings.
        counts: counts of ``documents``, ``malformed`` documents, ``items`` and ``rejected`` items.
        students: the student ids in the payloads.
        payloads: the payload ids.
    """

    rows: DataFrame
    counts: dict[str, int]
    students: KeySelection
    payloads: KeySelection

    @classmethod
    def of(
        cls, payloads: DataFrame, write: Callable[[DataFrame], DataFrame] = materialize
    ) -> DecodedFeed:
        """Decode payloads in a single job that also collects the counts and both key selections."""
        exploded_df = explode_payloads(payloads)
        numeric_cols = [
            field for field, (_, dtype) in ITEM_FIELDS.items() if dtype != TEXT
        ]
        extra_cols = exploded_df.drop(
            *ITEM_FIELDS, *PAYLOAD_LAYOUT.schema.names
        ).columns
        typed_df = coerce(
            exploded_df, PAYLOAD_LAYOUT, *map(col, [*extra_cols, *numeric_cols])
        )
        typed_df = typed_df.withColumns(
            {c: when(col("rejected"), col(c)) for c in numeric_cols}
        )
        counts = {
            "documents": count_if(coalesce("pos", lit(0)) == 0),
            "malformed": count_if(col("verdict") == "malformed"),
            "items": count("pos"),
            "rejected": count_if("rejected"),
        }
        key_cols = ("id_aluno", "payload_id")
        metrics = ObservedMetrics(
            **counts, **{c: collect_bucket_ids(c) for c in key_cols}
        )
        with limit_decode_batch_size(payloads.sparkSession):
            rows = write(metrics.on(typed_df))
        selections = (KeySelection(rows, c, metrics[c]) for c in key_cols)
        return cls(rows, {name: metrics[name] or 0 for name in counts}, *selections)

    @property
    def items(self) -> DataFrame:
        """The item rows, excluding placeholder rows for empty or malformed payloads."""
        return self.rows.filter(col("pos").isNotNull())


def scan_deliveries(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read payloads from JSON Lines files, in batch or streaming mode.

    Each line contains ``payload_id`` (send order), ``id_aluno``, ``fetched_at``, the portal
    document as the string ``body`` and, if documents can be redelivered, ``arrival_no``. A corrupt
    line becomes the body of a payload with a null id, which `parse_payloads` marks as malformed.
    The added ``sent`` column sorts the payloads from oldest to newest.
    """
    corrupt_record = col("_corrupt_record")
    lines = (
        reader.schema(_DELIVERY_SCHEMA).option("recursiveFileLookup", True).json(path)
    )
    return lines.select(
        when(corrupt_record.isNull(), col("payload_id")).alias("payload_id"),
        "id_aluno",
        col("fetched_at").try_cast(TIME),
        coalesce(corrupt_record, col("body")).alias("body"),
        "arrival_no",
        _send_order_key(col("payload_id"), lit("")),
    )


def scan_documents(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    student: int = DEFAULT_STUDENT,
    order: str = "path",
) -> DataFrame:
    """Read one portal document per file, returning payloads in the `scan_deliveries` format.

    The student id comes from an ancestor ``id_aluno=<id>`` folder and defaults to ``student``.
    ``payload_id`` is a hash of the full path (the ``file`` column) and implies no ordering.
    When ``order`` is ``path``, later paths in natural sort order are newer (``page10`` follows
    ``page9``). ``modified`` sorts by modification time first; use it for names like ``31-08-2026``.
    """
    files_df = reader.option("recursiveFileLookup", True).text(path, wholetext=True)
    files_df = files_df.select(
        "_metadata.file_path", "_metadata.file_modification_time", "value"
    )
    return _files_to_payloads(files_df.toDF("file", "modified", "body"), student, order)


def find_empty_documents(
    spark: SparkSession, path: str, student: int = DEFAULT_STUDENT
) -> DataFrame:
    """Return zero-byte files, which `scan_documents` skips, as payloads with a null timestamp."""
    files_df = list_files(spark, path).filter(col("size") == 0)
    placeholder_cols = {"modified": lit(None).cast(TIME), "body": lit("")}
    return _files_to_payloads(files_df.withColumns(placeholder_cols), student, "path")


def limit_decode_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batch size, as the decoder holds several copies of each batch."""
    return settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": _DECODE_BATCH_BYTES}
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload's body and add ``items``, ``item_count`` and ``verdict`` columns.

    The verdict is ``ok``, ``empty`` or ``malformed``; see `parse_document_items` for the rules.
    """
    has_ids = col("payload_id").isNotNull() & col("id_aluno").isNotNull()
    items = parse_document_items(when(has_ids, col("body")), _DOCUMENT_ITEM_SCHEMA)
    item_count = array_size("items")
    verdict = (
        when(item_count > 0, "ok").when(item_count == 0, "empty").otherwise("malformed")
    )
    return payloads.withColumn("items", items).withColumns(
        {"verdict": verdict, "item_count": coalesce(item_count, lit(0))}
    )


def explode_payloads(payloads: DataFrame) -> DataFrame:
    """Explode payloads into one row per item, with the item's fields as strings.

    A payload without items yields one row with a null ``pos``. Only malformed payloads keep their
    ``body``. Materialize the result to get items, rejected cells and quarantined payloads from a
    single parse.
    """
    malformed_body = when(col("verdict") == "malformed", col("body"))
    parsed_df = (
        parse_payloads(payloads).withColumn("body", malformed_body).drop("item_count")
    )
    exploded_df = parsed_df.select("*", posexplode_outer("items").alias("pos", "item"))
    return exploded_df.select("*", "item.*").drop("items", "item")


def extract_payload_items(exploded_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the typed items of exploded payloads, along with ``extra_cols``."""
    return coerce(
        exploded_df.filter(col("pos").isNotNull()), PAYLOAD_LAYOUT, *extra_cols
    )


def payload_arrival_order() -> Column:
    """Return the ``arrival`` sort key for exploded items of scanned payloads, oldest first."""
    return struct("sent", "pos").alias("arrival")


def item_arrival_order() -> Column:
    """Return the equivalent of `payload_arrival_order` for individually delivered items."""
    return struct(_send_order_key(col("load_id"), lit("")), "pos").alias("arrival")


def filter_malformed_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed or exploded payloads to quarantine, with their original bodies."""
    return parsed_df.filter(col("verdict") == "malformed").select(*FEED_PAYLOADS.names)


def read_feed(payloads: DataFrame) -> DataFrame:
    """Return the typed items of all valid payloads, skipping malformed ones without failing."""
    return extract_payload_items(explode_payloads(payloads))


def cast_items(raw_items: DataFrame) -> DataFrame:
    """Rename and cast raw items to the store's schema, keeping duplicate deliveries.

    Merges and most aggregations are unaffected by duplicates, so they skip the cost of
    `deduplicate_items`.
    """
    return coerce(raw_items, ITEM_LAYOUT)


def get_latest_items(raw_items: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest typed item per merge ``key``. Numbers are parsed only for those items."""
    # A section's items are contiguous within a load, so most are dropped before any shuffle.
    dedupe = (
        last_writes
        if tuple(key) == SECTION_KEY
        else partial(last_writes_per_owner, resent=True)
    )
    return cast_items(
        dedupe(raw_items, list(map(ITEM_LAYOUT.input_name, key)), ITEM_ORDER)
    )


def deduplicate_items(raw_items: DataFrame) -> DataFrame:
    """Deduplicate and cast items, assuming rows that share ``load_id`` and ``pos`` are identical.

    Redelivered loads are rare, so a scan of two narrow columns finds them and only their rows are
    shuffled. They are broadcast as hash bucket ids. The bucket count is fixed, so more redelivered
    loads mean more hash collisions with duplicate-free loads, which are then shuffled too.
    """
    bucket = pmod(xxhash64("load_id"), lit(_LOAD_BUCKETS))
    num_duplicates = count("*") - bit_count(bit_or(position_bitmask()))
    blocks_df = raw_items.groupBy("load_id", position_block()).agg(
        num_duplicates.alias("repeats")
    )
    duplicate_buckets = (
        blocks_df.filter("repeats > 0").select(bucket.alias("bucket")).distinct()
    )
    duplicate_buckets = broadcast(materialize(duplicate_buckets))
    unique_df, candidates_df = (
        raw_items.join(duplicate_buckets, bucket == col("bucket"), how)
        for how in ("anti", "semi")
    )
    return cast_items(unique_df.unionByName(candidates_df.distinct()))


def position_block() -> Column:
    """Return the index of the item's 64-position block within its load."""
    return shiftright("pos", 6)


def position_bitmask() -> Column:
    """Return a single-bit mask for the item's offset in its block. Duplicates collapse under OR."""
    return expr("shiftleft(1L, pos & 63)")


def _files_to_payloads(files_df: DataFrame, student: int, order: str) -> DataFrame:
    if order not in FILE_ORDERS:
        raise ValueError(f"the order of feed files must be one of {FILE_ORDERS}")
    padded_path = regexp_replace("file", "[0-9]+", "0" * _NUMBER_WIDTH + "$0")
    natural_sort_key = regexp_replace(
        padded_path, f"0*([0-9]{{{_NUMBER_WIDTH},}})", "$1"
    )
    sort_time = unix_millis("modified") if order == "modified" else lit(0)
    path_student_id = regexp_extract("file", "/id_aluno=(-?[0-9]+)/", 1).try_cast(ID)
    return files_df.select(
        xxhash64("file").alias("payload_id"),
        coalesce(path_student_id, lit(student).cast(ID)).alias("id_aluno"),
        col("modified").alias("fetched_at"),
        "body",
        lit(None).cast(ID).alias("arrival_no"),
        _send_order_key(sort_time, concat_ws(" ", natural_sort_key, "file")),
        "file",
    )


def _send_order_key(number: Column, name: Column) -> Column:
    return struct(number.cast(ID).alias("number"), name.alias("name")).alias("sent")
