"""Streaming revenue jobs: totals that account for corrections, and matching of charges to reversals."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    explode,
    lit,
    sequence,
    stack,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from farehouse.functions.measures import (
    non_negative_or_null,
    finite_or_null,
    pickup_month,
    sum_columns,
)
from farehouse.functions.times import to_micros, slot
from farehouse.operators.incremental import possible_matches
from farehouse.operators.joins import join_null_safe
from farehouse.operators.tables import Table, TableSpec
from farehouse.reports.zones import with_borough
from farehouse.schemas import (
    ARRIVAL_ORDER,
    INGESTION_METADATA,
    TRIP_KEY,
    TRIP_KEY_BY_TIME,
    TRIP_KEY_COLUMNS,
)
from farehouse.streaming.files import Batch, rewrite_partitions_once, build_batch_writer
from farehouse.streaming.ledger import (
    ledger_spec,
    record_entries,
    record_unseen_rows,
    union_earlier_entries,
)
from farehouse.warehouse.bronze import has_valid_times
from farehouse.warehouse.catalog import Warehouse
from farehouse.warehouse.silver import filter_eligible, rename_key_columns

BOROUGH_REVENUE = TableSpec(
    "gold",
    "borough_revenue",
    "Trips and revenue per pickup month and borough",
    {
        "pickup_month": "date",
        "borough": "string",
        "trips": "bigint",
        "revenue": "double",
    },
    partition_by=("pickup_month",),
)
# A replaced amount is retracted by decrementing its count here. Subtracting it from a running sum would be inaccurate:
# an extreme outlier destroys the floating-point precision of the other amounts in the sum.
AMOUNT_COUNTS = TableSpec(
    "silver",
    "borough_revenue_amounts",
    "How many current trips have each amount, per pickup month and borough",
    {
        "pickup_month": "date",
        "borough": "string",
        "amount": "double",
        "trips": "bigint",
    },
    bookkeeping={"batch_id": "string"},
    partition_by=("pickup_month",),
)
REVENUE_LEDGER = ledger_spec(
    "borough_revenue_trips",
    "Each version of a trip that counted as revenue, with the amount that it replaced",
    INGESTION_METADATA | {"amount": "double", "replaced": "double"},
)
REVERSAL_MATCHES = TableSpec(
    "gold",
    "reversal_matches",
    "Charges with the reversals that negate them",
    TRIP_KEY_COLUMNS
    | {
        "amount": "double",
        "charge_ts": "timestamp_ntz",
        "reversal_ts": "timestamp_ntz",
    },
    bookkeeping={"batch_id": "string"},
    partition_by=("batch_id",),
)
POSTING_LEDGER = ledger_spec(
    "postings",
    "The distinct charges and reversals seen",
    {"total_amount": "double", "ingestion_ts": "timestamp_ntz"},
)


def _get_newer_versions(ledger: Table, versions: DataFrame) -> DataFrame:
    """Return the batch rows that are the latest version of their trip so far, with the amounts they replace."""
    version = struct(*ARRIVAL_ORDER, "amount")
    return (
        union_earlier_entries(ledger, versions)
        .groupBy(*TRIP_KEY_BY_TIME, "pickup_month")
        .agg(
            F.max(version).alias("new"),
            F.max(when(col("is_earlier"), version)).alias("old"),
        )
        .where(~equal_null("new", "old"))
        .select(*TRIP_KEY, "pickup_month", "new.*", col("old.amount").alias("replaced"))
    )


def _count_amounts(
    zones: DataFrame, entries: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the stored counts, incremented for each entry's amount and decremented for the amount it replaces."""
    signed_counts = stack(lit(2), "amount", lit(1), "replaced", lit(-1)).alias(
        "amount", "trips"
    )
    deltas = (
        with_borough(entries, zones)
        .select("pickup_month", "borough", signed_counts)
        .dropna(subset="amount")
    )
    counts = (
        stored.unionByName(deltas)
        .groupBy("pickup_month", "borough", "amount")
        .agg(*sum_columns("trips"))
    )
    return counts.where("trips > 0")


def _update_borough_revenue(
    warehouse: Warehouse, zones: DataFrame, versions: DataFrame, batch: Batch
) -> None:
    revenue_table = warehouse[BOROUGH_REVENUE]
    counts_table = warehouse[AMOUNT_COUNTS]
    ledger = warehouse[REVENUE_LEDGER]
    entries = record_entries(ledger, _get_newer_versions(ledger, versions), batch)
    if not counts_table.partitions():
        entries = ledger.read()
    if months := revenue_table.partitions_of(entries):
        rewrite_partitions_once(
            counts_table, batch, months, partial(_count_amounts, zones, entries)
        )
        grouped_counts = (
            counts_table.read()
            .where(counts_table.within(months))
            .groupBy("pickup_month", "borough")
        )
        totals = grouped_counts.agg(
            *sum_columns("trips"), F.sum(col("trips") * col("amount")).alias("revenue")
        )
        revenue_table.rewrite(months, lambda _: totals)


def borough_revenue(
    deliveries: DataFrame, warehouse: Warehouse, zones: DataFrame
) -> DataStreamWriter:
    """Build a stream writer that updates BOROUGH_REVENUE. A newer trip version retracts the previous amount.

    `zones` must have one row per id and must not change for the lifetime of the job.
    """
    amount = zeroifnull(non_negative_or_null("total_amount")).alias("amount")
    versions = filter_eligible(deliveries).select(
        *TRIP_KEY, pickup_month(), *ARRIVAL_ORDER, amount
    )
    tables = REVENUE_LEDGER, AMOUNT_COUNTS, BOROUGH_REVENUE
    return build_batch_writer(
        versions,
        warehouse,
        "borough_revenue",
        tables,
        partial(_update_borough_revenue, warehouse, zones),
    )


def _join_charges_to_reversals(
    charges: DataFrame, reversals: DataFrame, reach: int
) -> DataFrame:
    """Join positive `charges` to the `reversals` that negate them, ingested at most `reach` microseconds apart.

    The join key includes a time bucket, so a posting is only compared with those in the same or an adjacent bucket.
    """
    total_amount = col("total_amount")
    ingestion_ts = col("ingestion_ts")
    time_bucket = slot(to_micros(ingestion_ts), reach)
    charges = charges.where(total_amount > 0).select(
        *TRIP_KEY,
        total_amount.alias("amount"),
        ingestion_ts.alias("charge_ts"),
        time_bucket.alias("slot"),
    )
    reversals = reversals.where(total_amount < 0).select(
        *TRIP_KEY,
        (-total_amount).alias("amount"),
        ingestion_ts.alias("reversal_ts"),
        explode(sequence(time_bucket - 1, time_bucket + 1)).alias("slot"),
    )
    gap_micros = F.abs(to_micros(col("charge_ts")) - to_micros(col("reversal_ts")))
    return join_null_safe(
        charges, reversals, [*TRIP_KEY_BY_TIME, "amount", "slot"]
    ).where(gap_micros <= reach)


def _append_reversal_matches(
    warehouse: Warehouse, reach: int, postings: DataFrame, batch: Batch
) -> None:
    ledger = warehouse[POSTING_LEDGER]
    new_postings = record_unseen_rows(ledger, postings, batch)
    candidates = possible_matches(ledger, new_postings, TRIP_KEY, "pickup_month")
    matches = _join_charges_to_reversals(new_postings, candidates, reach).union(
        _join_charges_to_reversals(
            candidates.where(col("batch_id") != batch.id), new_postings, reach
        )
    )
    warehouse[REVERSAL_MATCHES].append_once(batch.id, matches)


def reversal_matches(
    deliveries: DataFrame, warehouse: Warehouse, within: timedelta = timedelta(days=90)
) -> DataStreamWriter:
    """Build a stream writer that appends each charge-reversal pair to REVERSAL_MATCHES once, when both have arrived."""
    postings = (
        rename_key_columns(deliveries.where(has_valid_times()))
        .where(finite_or_null(col("total_amount")) != 0)
        .select(*POSTING_LEDGER.columns, pickup_month())
    )
    process_batch = partial(
        _append_reversal_matches, warehouse, within // timedelta(microseconds=1)
    )
    return build_batch_writer(
        postings,
        warehouse,
        "reversal_matches",
        (POSTING_LEDGER, REVERSAL_MATCHES),
        process_batch,
    )
