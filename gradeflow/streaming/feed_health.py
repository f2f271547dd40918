"""Hourly volume and data quality metrics for the item feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from gradeflow.functions.dates import utc_hour
from gradeflow.operators.joins import lookup
from gradeflow.operators.upsert import ITEM_ORDER, has_complete_key
from gradeflow.schemas import ASSESSMENT_KEY
from gradeflow.sources.feed import position_bitmask, position_block
from gradeflow.sources.store import Transaction, Store
from gradeflow.streaming.sink import publish_item_batches

FEED_HEALTH = "feed_health"
SEEN_ITEMS = "seen_items"

_COLUMNS = (
    *ASSESSMENT_KEY,
    *ITEM_ORDER,
    "fetched_at",
    "cod_disc",
    "valor_maximo",
    "nota_obtida",
)
_BLOCK_KEY = ("hour_start", "load_id", "block")
_COUNT_COLUMNS = ("item_count", "graded", "rejected", "keyless", "uncoded")


def stream_feed_health(
    delivered: DataFrame, store: Store, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``feed_health``, the counts of received rows and distinct items per UTC hour.

    Items with a grade, an unparseable number, an incomplete key or a missing code are also counted
    separately. Batches may arrive out of order; the affected hours are updated.

    To deduplicate items, the job tracks each as one bit in a bitmask per load and block of 64
    positions. Bitmasks are merged with bitwise OR, so duplicates are eliminated before the shuffle
    and the state is about one row per load rather than one per item.
    """
    return publish_item_batches(
        delivered, _COLUMNS, store, checkpoint, _update_hourly_counts, interval
    )


def _update_hourly_counts(draft: Transaction, items: DataFrame) -> None:
    existing_masks = draft.read(SEEN_ITEMS) if SEEN_ITEMS in draft else None
    new_masks = draft.append(SEEN_ITEMS, _build_bitmasks(items))
    if existing_masks is None:
        counts = _compute_block_deltas(new_masks, new_masks.limit(0))
    else:
        # Loads mostly arrive in order, so this lower bound skips nearly all files.
        recent_masks = existing_masks.filter(
            col("load_id") >= new_masks.agg(F.min("load_id")).scalar()
        )
        deltas = _compute_block_deltas(
            new_masks, lookup(recent_masks, new_masks, _BLOCK_KEY, "semi")
        )
        counts = draft.read(FEED_HEALTH).unionByName(deltas)
    totals = (F.sum(name).alias(name) for name in ("received", *_COUNT_COLUMNS))
    draft.replace(FEED_HEALTH, counts.groupBy("hour_start").agg(*totals))


def _build_bitmasks(items: DataFrame) -> DataFrame:
    """Return each block's received row count and a bitmask of the matching items per metric."""
    metric_conditions = {
        "item_count": lit(True),
        "graded": col("nota_obtida").isNotNull(),
        "rejected": col("rejected"),
        "keyless": ~has_complete_key(ASSESSMENT_KEY),
        "uncoded": col("cod_disc").isNull(),
    }
    block_columns = {
        "hour_start": utc_hour(col("fetched_at")),
        "block": position_block(),
    }
    return (
        items.withColumns(block_columns)
        .groupBy(*_BLOCK_KEY)
        .agg(
            count("*").alias("received"),
            *(
                _bit_or_if(position_bitmask(), metric_conditions[name]).alias(name)
                for name in _COUNT_COLUMNS
            ),
        )
    )


def _compute_block_deltas(new_masks: DataFrame, existing_masks: DataFrame) -> DataFrame:
    """Return the per-block count increments that the new bitmasks add to the existing ones."""
    is_new = col("is_new")

    def count_new_bits(mask: Column) -> Column:
        return bit_count(bit_or(mask)) - bit_count(_bit_or_if(mask, ~is_new))

    return (
        new_masks.withColumn("is_new", lit(True))
        .unionByName(existing_masks.withColumn("is_new", lit(False)))
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.sum(when(is_new, col("received"))).alias("received"),
            *(count_new_bits(col(name)).alias(name) for name in _COUNT_COLUMNS),
        )
        .drop("load_id", "block")
    )


def _bit_or_if(mask: Column, condition: Column) -> Column:
    return bit_or(when(condition, mask).otherwise(0))
