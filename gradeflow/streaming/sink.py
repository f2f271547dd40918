"""Exactly-once streaming sink for the store."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gradeflow.operators.coercion import coerce
from gradeflow.operators.joins import owners_in_place
from gradeflow.sources.feed import ITEM_LAYOUT
from gradeflow.sources.store import Transaction, Store
from gradeflow.sources.workspace import use_zstd_compression, short_lived_steps


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def publish_batches(
    stream: DataFrame,
    store: Store,
    checkpoint: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
    refresh: Callable[[Transaction], None] = lambda draft: None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(draft, batch)`` and commits once per micro-batch.

    The batch ID is committed with the tables, so a batch that Spark replays after a failure is
    detected and skipped. With an ``interval`` such as ``"1 minute"`` the query keeps running;
    without one, it processes the available data and stops. In both cases, restarting with the
    same ``checkpoint`` resumes where it left off.

    ``refresh`` applies changes made outside the stream, such as an edited sheet. It runs once at
    startup and again as the first step of every batch.
    """
    initial_draft = store.draft()
    with short_lived_steps():
        refresh(initial_draft)
    initial_draft.publish()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress_key = f"stream:{query_id}"
        draft = store.draft()
        if batch_id <= draft.marks.get(progress_key, -1):
            return
        with short_lived_steps():
            refresh(draft)
            process_batch(draft, batch)
        draft.marks[progress_key] = batch_id
        draft.publish()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def publish_item_batches(
    delivered: DataFrame,
    columns: Sequence[str],
    store: Store,
    checkpoint: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
    refresh: Callable[[Transaction], None] = lambda draft: None,
) -> StreamingQuery:
    """Run `publish_batches` on raw feed items, coercing their types before ``process_batch``.

    Spark cannot prune source columns from inside a batch, so the job lists the typed ``columns``
    it needs. Coercion happens inside the batch, so a pass that reads only keys parses no numbers.
    The source also determines the batch's task size; everything else runs under
    `owners_in_place`. Each batch's output is soon rewritten by the next, so it is written with
    `use_zstd_compression`.
    """
    layout = ITEM_LAYOUT.only(columns)

    def process_typed_batch(draft: Transaction, batch: DataFrame) -> None:
        with ExitStack() as stack:
            for spark in (draft.spark, batch.sparkSession):
                stack.enter_context(owners_in_place(spark))
                stack.enter_context(use_zstd_compression(spark))
            process_batch(draft, coerce(batch, layout))

    def refresh_with_config(draft: Transaction) -> None:
        with owners_in_place(draft.spark), use_zstd_compression(draft.spark):
            refresh(draft)

    projected = delivered.select(*map(layout.input_name, layout.schema.names))
    return publish_batches(
        projected, store, checkpoint, process_typed_batch, interval, refresh_with_config
    )
