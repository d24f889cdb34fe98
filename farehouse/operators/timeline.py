"""Skew-resistant time-series operators, partitioned so that no task processes an entire hot key or event burst.

Timestamps are in microseconds. Events are bucketed into fixed-length time blocks, and skewed blocks are split into
sub-blocks. Events are aggregated per timestamp before sorting, so a sub-block's length bounds its row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_first,
    isnull,
    lit,
    struct,
    when,
)

from farehouse.functions.measures import sum_columns
from farehouse.functions.times import MINUTE, slot
from farehouse.operators.joins import broadcast_if_small
from farehouse.operators.scratch import materialize

# Skew threshold: a block with more events than this is split into sub-blocks of PIECE_LENGTH microseconds.
CROWDED_EVENTS = 250_000
PIECE_LENGTH = 50_000


def sub_block_of(instant: Column) -> Column:
    return slot(instant, PIECE_LENGTH)


def _split_skewed_blocks(events: DataFrame) -> DataFrame:
    """Add the block's event count (`crowd`) and the sub-block (`piece`). Both are null unless the block is skewed."""
    block_counts = (
        events.groupBy("block")
        .agg(count("*").alias("crowd"))
        .where(col("crowd") > CROWDED_EVENTS)
    )
    skewed_blocks = materialize(block_counts)
    sub_block = when(col("crowd").isNotNull(), sub_block_of(col("instant")))
    return events.join(
        broadcast_if_small(skewed_blocks, skewed_blocks.count()), "block", "left"
    ).withColumn("piece", sub_block)


def _merge_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Merge time spans into one span per `group_cols` group.

    Each span has a timestamp (`instant`), a net change in open intervals (`net`) and a count of interval starts
    (`started`). `peak` is its maximum cumulative change at any start, first reached at `instant`; null with no starts.
    """
    prior_net = F.sum("net").over(
        Window.partitionBy(*group_cols).orderBy("instant")
    ) - col("net")
    return (
        spans.withColumn("peak", prior_net + col("peak"))
        .groupBy(*group_cols)
        .agg(
            *sum_columns("net", "started"),
            F.max(struct("peak", (-col("instant")).alias("earliness"))).alias("best"),
        )
        .select(
            *group_cols,
            "net",
            "started",
            "best.peak",
            (-col("best.earliness")).alias("instant"),
        )
    )


def peak_overlaps(
    intervals: DataFrame, period: int, block_length: int = 15 * MINUTE
) -> DataFrame:
    """Compute the peak concurrency of half-open intervals [start, end) for each period in which any start.

    Returns the number of starts (`started`), the maximum number of intervals open at any of those starts (`peak`)
    and the first timestamp with that maximum (`instant`).

    `period` must be a multiple of `block_length`. The running count is computed hierarchically: within sub-blocks,
    across a block's sub-blocks, across a period's blocks, and finally over one row per period.
    """
    events = intervals.selectExpr("stack(2, start, 1, end, -1) AS (instant, step)")
    spans = (
        _split_skewed_blocks(
            events.withColumn("block", slot(col("instant"), block_length))
        )
        .groupBy("block", "piece", "instant")
        .agg(F.sum("step").alias("net"), count_if(col("step") > 0).alias("started"))
        .withColumns(
            {
                "peak": when(col("started") > 0, col("net")),
                "period": slot(col("instant"), period),
            }
        )
    )
    for group_cols in (["block", "piece", "period"], ["block", "period"], ["period"]):
        spans = _merge_spans(spans, *group_cols)
    prior_net = F.sum("net").over(Window.orderBy("period")) - col("net")
    return spans.select(
        "instant", "started", (prior_net + col("peak")).alias("peak")
    ).where("started > 0")


def match_next_offer(events: DataFrame, key: str, horizon: int) -> DataFrame:
    """Match requests to offers with a forward as-of join. Events are (key, instant, is_offer); non-offers are requests.

    Returns one row per key and timestamp with requests, with their count (`requests`) and the `wait` until the key's
    first strictly later offer. `wait` is null unless it is less than `horizon`. Blocks are one horizon long,
    so the matching offer is either in the request's block or the first offer of the next block.
    """
    offer_time = when(col("is_offer"), col("instant"))
    events = _split_skewed_blocks(
        events.withColumns(
            {"block": slot(col("instant"), horizon), "offered": offer_time}
        )
    )
    per_timestamp = events.groupBy(key, "block", "piece", "instant").agg(
        count_if(~col("is_offer")).alias("requests"), F.min("offered").alias("offered")
    )
    lookahead_offers = _find_next_offers_by_block(events, key).withColumns(
        {"instant": col("offered"), "requests": lit(0)}
    )
    wait = col("next_offer") - col("instant")
    return (
        per_timestamp.unionByName(lookahead_offers)
        .withColumn("next_offer", _next_offer_time(["block", key, "piece"], "instant"))
        .where("requests > 0")
        .select(key, "instant", "requests", when(wait < horizon, wait).alias("wait"))
    )


def _next_offer_time(partition_cols: list[str], order_col: str) -> Column:
    """Return the earliest offer time among the partition's subsequent rows, ordered by `order_col` with nulls last."""
    descending_window = Window.partitionBy(partition_cols).orderBy(
        desc_nulls_first(order_col)
    )
    return F.min("offered").over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _find_next_offers_by_block(events: DataFrame, key: str) -> DataFrame:
    """Find each key's first offer after every unsplit block or sub-block, looking ahead to the end of the next block."""
    first_offer = F.min("offered").alias("offered")
    next_block_offers = (
        events.where("is_offer")
        .groupBy(key, (col("block") - 1).alias("block"))
        .agg(first_offer)
    )
    sub_block_offers = (
        events.where("crowd IS NOT NULL")
        .groupBy(key, "block", "piece")
        .agg(first_offer)
    )
    next_offer = when(isnull("piece"), col("offered")).otherwise(
        _next_offer_time([key, "block"], "piece")
    )
    return sub_block_offers.unionByName(
        next_block_offers, allowMissingColumns=True
    ).withColumn("offered", next_offer)


def merge_periods(periods: DataFrame, key: Sequence[str], max_gap: int) -> DataFrame:
    """Merge each key's periods (first, last, events) that overlap or are at most `max_gap` apart.

    Periods that start in the same time bucket of length `max_gap` always merge, so they are pre-aggregated. The
    per-key window then processes at most one row per bucket, regardless of the key's event count.
    """
    merge_aggs = (
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("events").alias("events"),
    )
    key_window = Window.partitionBy(*key).orderBy("first")
    max_prior_end = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.groupBy(*key, slot(col("first"), max_gap).alias("slot"))
        .agg(*merge_aggs)
        .withColumn("after_pause", col("first") - max_prior_end > max_gap)
        .withColumn("period", count_if("after_pause").over(key_window))
        .groupBy(*key, "period")
        .agg(*merge_aggs)
        .drop("period")
    )
