"""Data quality rules for delivered trip records."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from farehouse.functions.codes import FLAG_LABELS, RATE_LABELS
from farehouse.warehouse.bronze import has_valid_times


def trip_fault_conditions() -> dict[str, Column]:
    """Return the fault conditions for raw or bronze rows, keyed by fault name. They never evaluate to null."""
    true_lit, false_lit = lit(True), lit(False)
    return {
        "null_vendor": col("vendorid").isNull(),
        "bad_times": ~has_valid_times(),
        "odd_flag": coalesce(~col("store_and_fwd_flag").isin(*FLAG_LABELS), true_lit),
        "unknown_rate": coalesce(~col("ratecodeid").isin(*RATE_LABELS), true_lit),
        "null_location": col("pulocationid").isNull() | col("dolocationid").isNull(),
        "passenger_not_positive": coalesce(col("passenger_count") <= 0, false_lit),
        "negative_total": coalesce(col("total_amount") < 0, false_lit),
    }
