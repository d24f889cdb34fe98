"""Find frequent items using mergeable Misra-Gries summaries (Agarwal et al., "Mergeable Summaries", 2012)."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from farehouse.operators.scratch import materialize
from farehouse.shipping import register_module_by_value

register_module_by_value(__name__)


def _summarize_partition(
    item: list[str], counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's Misra-Gries counters, then a null-item row with the total discarded count, if any."""
    summary, discarded_count = [], 0
    for batch in batches:
        schema = pa.schema(field.with_nullable(True) for field in batch.schema)
        merged = pa.Table.from_batches([*summary, batch.cast(schema)]).group_by(
            item, use_threads=False
        )
        merged = merged.aggregate([("estimate", "sum")])
        counts = merged["estimate_sum"].to_numpy()
        threshold = (
            np.partition(counts, -counters - 1)[-counters - 1]
            if len(counts) > counters
            else 0
        )
        discarded_count += int(np.minimum(counts, threshold).sum())
        decremented = pa.table(
            [*merged.select(item).columns, pa.array(counts - threshold)], schema=schema
        )
        summary = decremented.filter(counts > threshold).to_batches()
    yield from summary
    if discarded_count:
        yield pa.RecordBatch.from_pylist([{"estimate": discarded_count}], schema)


def frequent_items(df: DataFrame, item: list[str], error: float) -> DataFrame:
    """Return frequent values of the non-null `item` columns, with a count `estimate` and the exact `total` row count.

    Estimates undercount by less than error * total. Items with at least twice that many rows are always returned, and
    items with fewer than error * total never are. Each task retains and emits at most 1 / error counters, regardless
    of input size.
    """
    counts = df.select(*item, lit(1).cast("bigint").alias("estimate"))
    summaries = materialize(
        counts.mapInArrow(
            partial(_summarize_partition, item, math.ceil(1 / error)),
            counts.schema.toNullable(),
        )
    )
    return (
        summaries.dropna()
        .groupBy(item)
        .agg(F.sum("estimate").alias("estimate"))
        .withColumn("total", summaries.agg(F.sum("estimate")).scalar())
        .where(col("estimate") >= error * col("total"))
    )
