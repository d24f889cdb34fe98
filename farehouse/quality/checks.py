"""Data quality checks on the stored layers: bronze value domains and faults, and star schema integrity."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from farehouse.functions.measures import sum_or_zero, sum_columns
from farehouse.functions.parsing import trimmed
from farehouse.quality.rules import trip_fault_conditions
from farehouse.schemas import DELIVERIES, ZONE_TEXT_COLUMNS
from farehouse.warehouse.gold import Star

# The checks in `check_star_integrity` that must report zero violations after a correct load.
INVARIANTS = (
    "repeated_trip_keys",
    "repeated_date_keys",
    "repeated_payment_keys",
    "trips_missing_from_fact",
    "null_date_or_payment_keys",
    "dangling_keys",
)

_FINDING_COLUMNS = {
    "id_value": "bigint",
    "second_id_value": "bigint",
    "number_value": "double",
    "text_value": "string",
}


def _finding_struct(check_name: str, **columns: str) -> Column:
    fields = (
        (col(columns[name]) if name in columns else lit(None).cast(dtype)).alias(name)
        for name, dtype in _FINDING_COLUMNS.items()
    )
    return struct(lit(check_name).alias("check_name"), *fields)


def check_bronze_trips(bronze: DataFrame) -> DataFrame:
    """Count bronze rows for each vendor, flag, rate code, passenger count and checked fault.

    All checks share one scan, which aggregates by the low-cardinality combination of checked values. `bad_times`
    always has a row, so a clean table reports an explicit zero.
    """
    faults = trip_fault_conditions()
    combination_counts = bronze.groupBy(
        "vendorid",
        "store_and_fwd_flag",
        "ratecodeid",
        "passenger_count",
        when(faults["null_location"], struct("pulocationid", "dolocationid")).alias(
            "gap"
        ),
        faults["bad_times"].alias("bad_times"),
    ).agg(count("*").alias("row_count"))
    findings = array(
        _finding_struct("vendor", id_value="vendorid"),
        _finding_struct("flag", text_value="store_and_fwd_flag"),
        _finding_struct("rate_code", number_value="ratecodeid"),
        _finding_struct("passenger_count", number_value="passenger_count"),
        when(
            faults["passenger_not_positive"],
            _finding_struct("passenger_not_positive", number_value="passenger_count"),
        ),
        when(
            col("gap").isNotNull(),
            _finding_struct(
                "null_location",
                id_value="gap.pulocationid",
                second_id_value="gap.dolocationid",
            ),
        ),
        when(col("bad_times"), _finding_struct("bad_times")),
    )
    zero_row = bronze.sparkSession.range(1, numPartitions=1).select(
        inline(array(_finding_struct("bad_times"))), lit(0)
    )
    finding_rows = combination_counts.select(
        inline(array_compact(findings)), "row_count"
    )
    return (
        finding_rows.union(zero_row)
        .groupBy("check_name", *_FINDING_COLUMNS)
        .agg(*sum_columns("row_count"))
    )


def find_faulty_rows(deliveries: DataFrame) -> DataFrame:
    """Return the raw or bronze rows that violate a rule, with comma-separated fault names in `faults`."""
    faults = concat_ws(
        ",",
        *(when(condition, name) for name, condition in trip_fault_conditions().items()),
    )
    return deliveries.select(faults.alias("faults"), *DELIVERIES).where(
        col("faults") != ""
    )


def check_bronze_zones(zones: DataFrame) -> DataFrame:
    """Count bronze zone rows with a null id or untrimmed text, per check and id. Empty for a clean table."""
    conditions = {"null_id": col("locationid").isNull()}
    conditions |= {
        f"untrimmed_{name}": trimmed(col(name)) != col(name)
        for name in ZONE_TEXT_COLUMNS
    }
    failed_checks = array_compact(
        array(*(when(condition, check) for check, condition in conditions.items()))
    )
    return (
        zones.select(explode(failed_checks).alias("check_name"), "locationid")
        .groupBy("check_name", "locationid")
        .agg(count("*").alias("row_count"))
    )


def _counts(df: DataFrame, **checks: Column) -> DataFrame:
    totals = df.agg(*(count_expr.alias(name) for name, count_expr in checks.items()))
    return totals.select(
        explode(create_map(*(arg for name in checks for arg in (lit(name), name))))
    )


def _count_duplicate_keys(df: DataFrame, key: str, check_name: str) -> DataFrame:
    key_counts = df.where(col(key).isNotNull()).groupBy(key).count()
    return _counts(key_counts, **{check_name: count_if(col("count") > 1)})


def _find_orphan_keys(
    fact: DataFrame, foreign_keys: list[str], dimension: DataFrame, join_key: str
) -> DataFrame:
    referenced_keys = (
        fact.select(explode(array(*foreign_keys)).alias(join_key))
        .dropna()
        .groupBy(join_key)
        .count()
    )
    return referenced_keys.join(dimension, join_key, "left_anti").select("count")


def _reconcile_fact_with_silver(fact: DataFrame, trips: DataFrame) -> DataFrame:
    roles = ("pickup", "dropoff")
    per_trip = fact.groupBy("trip_key").agg(
        count("*").alias("copies"),
        *(count_if(isnull(f"{role}_location_key")).alias(role) for role in roles),
    )
    checks = {
        "repeated_trip_keys": count_if(col("copies") > 1),
        "trips_missing_from_fact": count_if(isnull("copies")),
    }
    for role in roles:
        id_is_null = isnull(f"{role}_location_id")
        checks[f"null_{role}_id"] = sum_or_zero(when(id_is_null, col(role)))
        checks[f"unlisted_{role}_id"] = sum_or_zero(when(~id_is_null, col(role)))
    return _counts(
        per_trip.join(trips, col("trip_key") == col("trip_id"), "full"), **checks
    )


def check_star_integrity(star: Star, trips: DataFrame) -> DataFrame:
    """Validate the star schema against the silver `trips` and return violation counts per check, including zeros.

    Null location keys in the fact table and multi-row zones reflect the input data; all other checks are INVARIANTS.
    """
    fact = star.fact
    date_keys = ["pickup_date_key", "dropoff_date_key"]
    orphan_counts = (
        _find_orphan_keys(fact, date_keys, star.dates, "date_key")
        .union(
            _find_orphan_keys(
                fact,
                ["pickup_location_key", "dropoff_location_key"],
                star.locations,
                "location_key",
            )
        )
        .union(
            _find_orphan_keys(fact, ["payment_type_key"], star.payments, "payment_key")
        )
    )
    has_null_key = reduce(or_, map(isnull, [*date_keys, "payment_type_key"]))
    results = [
        _reconcile_fact_with_silver(fact, trips),
        _counts(fact, null_date_or_payment_keys=count_if(has_null_key)),
        _counts(orphan_counts, dangling_keys=sum_or_zero("count")),
        _count_duplicate_keys(star.locations, "location_id", "multi_row_locations"),
        _count_duplicate_keys(star.dates, "date_key", "repeated_date_keys"),
        _count_duplicate_keys(star.payments, "payment_key", "repeated_payment_keys"),
    ]
    return reduce(DataFrame.union, results).toDF("check_name", "offenders")


def get_invariant_violations(findings: DataFrame) -> dict[str, int]:
    """Return the violation count of each failed invariant, given the result of `check_star_integrity`."""
    return dict(
        findings.where(
            col("check_name").isin(*INVARIANTS) & (col("offenders") > 0)
        ).collect()
    )
