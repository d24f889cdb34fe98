"""Data profiling of deliveries, to trace quality issues to a load, file, column or vendor."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    length,
    lit,
    posexplode,
    sqrt,
    stack,
    struct,
    try_divide,
    when,
)

from farehouse.functions.measures import (
    finite_or_null,
    is_finite,
    pickup_month,
    sum_or_zero,
    sum_columns,
)
from farehouse.functions.parsing import coerce
from farehouse.functions.times import month_start
from farehouse.operators.scratch import materialize
from farehouse.quality.rules import trip_fault_conditions
from farehouse.schemas import SOURCE
from farehouse.warehouse.silver import rename_key_columns

CODE_COLUMNS = ["payment_type", "ratecodeid", "trip_type"]

# The amounts that sum to total_amount, and the tolerance for rounding to cents.
TOTAL_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
    "cbd_congestion_fee",
)
TOTAL_TOLERANCE = 0.005


def score_load_quality(deliveries: DataFrame) -> DataFrame:
    """Count the rows with each fault and the clean rows per load. Rejected rows are included."""
    faults = trip_fault_conditions()
    flagged = deliveries.select(
        "ingestion_ts", *(condition.alias(name) for name, condition in faults.items())
    )
    return flagged.groupBy("ingestion_ts").agg(
        count("*").alias("row_count"),
        *(count_if(name).alias(name) for name in faults),
        count_if(~greatest(*faults)).alias("clean_rows"),
    )


def detect_fault_rate_spikes(
    deliveries: DataFrame, min_score: float = 4.0
) -> DataFrame:
    """Compare each load's rate of each fault with the rate across all earlier loads. The first load is omitted.

    `score` is the two-proportion z statistic, null where no row or every row has the fault.
    """
    prior_window = (
        Window.partitionBy("fault")
        .orderBy("ingestion_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_count = col("row_count")
    fault_count = col("faulty_rows")
    prior_row_count = col("rows_before")
    prior_fault_count = col("faulty_before")
    rate = fault_count / row_count
    prior_rate = prior_fault_count / prior_row_count
    pooled_rate = (fault_count + prior_fault_count) / (row_count + prior_row_count)
    z_score = try_divide(
        rate - prior_rate,
        sqrt(pooled_rate * (1 - pooled_rate) * (1 / row_count + 1 / prior_row_count)),
    )
    return (
        score_load_quality(deliveries)
        .unpivot(
            ["ingestion_ts", "row_count"],
            list(trip_fault_conditions()),
            "fault",
            "faulty_rows",
        )
        .withColumns(
            {
                "rows_before": F.sum(row_count).over(prior_window),
                "faulty_before": F.sum(fault_count).over(prior_window),
            }
        )
        .where(prior_row_count.isNotNull())
        .select(
            "ingestion_ts",
            "fault",
            row_count,
            fault_count,
            rate.alias("rate"),
            prior_rate.alias("earlier_rate"),
            z_score.alias("score"),
            coalesce(z_score >= min_score, lit(False)).alias("is_alert"),
        )
    )


def count_parse_failures(text_deliveries: DataFrame) -> DataFrame:
    """Count the values that are missing, parsed or silently coerced to null, per file and non-string column."""
    target_types = {name: dtype for name, dtype in SOURCE.items() if dtype != "string"}
    # Encode each value as a small integer: null if missing, -1 if it parses, otherwise its length.
    parse_results = text_deliveries.select(
        "source_file",
        *(
            when(coerce(col(name), "string", dtype).isNull(), length(name))
            .otherwise(-1)
            .alias(name)
            for name, dtype in target_types.items()
        ),
    )
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count_if(isnull(name)).alias("missing"),
            count_if(col(name) < 0).alias("parsed"),
            count_if(col(name) >= 0).alias("failed"),
            when(F.max(name) >= 0, F.max(name)).cast("bigint").alias("longest_failed"),
        )
        for name in target_types
    )
    return (
        parse_results.groupBy("source_file")
        .agg(array(*column_stats).alias("all"))
        .select("source_file", inline("all"))
    )


def _value_counts(df: DataFrame, columns: list[str], *group_columns: str) -> DataFrame:
    """Count rows per group, column_name and value in one scan. All `columns` must have the same type."""
    return (
        df.select(
            *group_columns, posexplode(array(*columns)).alias("position", "value")
        )
        .groupBy(*group_columns, "position", "value")
        .count()
        .select(
            *group_columns,
            lit(columns)[col("position")].alias("column_name"),
            "value",
            "count",
        )
    )


def profile_numeric_columns(deliveries: DataFrame) -> DataFrame:
    """Profile double columns: null and non-finite counts, plus signs, cardinality, range and mean of finite values."""
    value = col("value")
    finite_value = finite_or_null(col("value"))

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    columns = [name for name, dtype in SOURCE.items() if dtype == "double"]
    # Add a zero count so that every column has a row even when the input is empty.
    zero_rows = deliveries.sparkSession.range(1, numPartitions=1).select(
        explode(lit(columns)), lit(None), lit(0)
    )
    counts = _value_counts(deliveries, columns).union(zero_rows)
    return counts.groupBy("column_name").agg(
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(~is_finite(value)).alias("nonfinite_count"),
        count_rows_where(is_finite(value)).alias("finite_count"),
        count_rows_where(finite_value < 0).alias("negative_count"),
        count_rows_where(finite_value == 0).alias("zero_count"),
        count(finite_value).alias("distinct_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        try_divide(
            F.sum(finite_value * col("count")), count_rows_where(is_finite(value))
        ).alias("mean_value"),
    )


def compute_code_drift(bronze: DataFrame) -> DataFrame:
    """Compute each code column's distribution drift (total variation distance) from the prior non-empty load month."""
    counts = materialize(
        _value_counts(
            bronze.withColumn("load_month", month_start("ingestion_ts")),
            CODE_COLUMNS,
            "load_month",
        )
    )
    monthly_totals = counts.groupBy("column_name", "load_month").agg(
        F.sum("count").alias("month_rows")
    )
    window = Window.partitionBy("column_name").orderBy("load_month")
    monthly_totals = monthly_totals.withColumns(
        {
            "before": lag("load_month").over(window),
            "after": lead("load_month").over(window),
        }
    )
    share = col("count") / col("month_rows")
    zero = lit(0.0)
    # Each share is used in two comparisons: with the previous month and with the next month.
    comparisons = stack(
        lit(2), "load_month", "before", share, zero, "after", "load_month", zero, share
    )
    return (
        counts.join(monthly_totals, ["column_name", "load_month"])
        .select(
            "column_name",
            "value",
            comparisons.alias("load_month", "previous_month", "share", "old_share"),
        )
        .dropna(subset=["load_month", "previous_month"])
        .groupBy("column_name", "load_month", "previous_month", "value")
        .agg(*sum_columns("share", "old_share"))
        .groupBy("column_name", "load_month", "previous_month")
        .agg(
            (F.sum(F.abs(col("share") - col("old_share"))) / 2).alias("drift"),
            count_if(col("old_share") == 0).alias("new_values"),
            count_if(col("share") == 0).alias("vanished_values"),
        )
    )


def summarize_total_mismatches(bronze: DataFrame) -> DataFrame:
    """Report how often and by how much total_amount differs from the sum of its components, per vendor and month."""
    components = [coalesce(name, lit(0.0)) for name in TOTAL_COMPONENTS]
    total, diff = col("total_amount"), col("gap")
    return (
        rename_key_columns(bronze)
        .where(is_finite(total) & is_finite(greatest(*map(F.abs, components))))
        .withColumn("gap", total - sum(components))
        .groupBy("vendor_id", pickup_month())
        .agg(
            count("*").alias("checked_rows"),
            count_if(diff > TOTAL_TOLERANCE).alias("over_rows"),
            count_if(diff < -TOTAL_TOLERANCE).alias("under_rows"),
            sum_or_zero(when(F.abs(diff) > TOTAL_TOLERANCE, F.abs(diff))).alias(
                "gap_amount"
            ),
        )
    )
