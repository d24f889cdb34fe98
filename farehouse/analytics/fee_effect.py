"""Difference-in-differences estimate of the congestion fee's effect on demand and trip times."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    floor,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from farehouse.analytics.predictions import (
    LONGEST_MILES,
    LONGEST_SECONDS,
    SHORTEST_SECONDS,
)
from farehouse.functions.measures import (
    non_negative_or_null,
    duration_seconds,
    pickup_date,
    sum_or_zero,
    sum_columns,
)
from farehouse.operators.scratch import materialize
from farehouse.reports.zones import ROUTE_KEY, with_borough

_Z_95 = 1.96
_RESULT_KEY = ["all_boroughs", "borough", "metric", "comparison"]


def _aggregate_half_periods(
    trips: DataFrame, start: date, days: int, fee_share_threshold: float
) -> DataFrame:
    """Aggregate trips by route and half-period, flagging treated pickup zones as `affected`.

    Trips from a control zone into a treated zone also pay the fee, so they are excluded from both periods.
    """
    day = col("day")
    seconds = col("seconds")
    miles = col("trip_distance")
    is_plausible = (
        seconds.between(SHORTEST_SECONDS, LONGEST_SECONDS)
        & (miles > 0)
        & (miles <= LONGEST_MILES)
    )
    routes = materialize(
        trips.withColumns(
            {"day": datediff(pickup_date(), lit(start)), "seconds": duration_seconds()}
        )
        .where(col("pickup_location_id").isNotNull() & (day >= -days) & (day < days))
        .groupBy(*ROUTE_KEY, floor(day / (days / 2)).alias("half"))
        .agg(
            count("*").alias("trips"),
            count_if(non_negative_or_null("cbd_congestion_fee") > 0).alias("charged"),
            count_if(is_plausible).alias("timed"),
            F.sum(when(is_plausible, seconds / 60)).alias("minutes"),
            F.sum(when(is_plausible, miles)).alias("miles"),
        )
    )
    post_fee = (
        routes.where("half >= 0")
        .groupBy("pickup_location_id")
        .agg(*sum_columns("charged", "trips"))
    )
    treated = post_fee.where(
        col("charged") > fee_share_threshold * col("trips")
    ).select("pickup_location_id", lit(True))
    for zone_column, flag in zip(ROUTE_KEY, ("affected", "inbound")):
        routes = routes.join(
            treated.toDF(zone_column, flag), zone_column, "left"
        ).fillna(False, flag)
    return routes.where("affected OR NOT inbound")


def _aggregate_zone_totals(half_periods: DataFrame, days: int) -> DataFrame:
    """Return the pre- and post-period numerator and denominator for each zone, metric and comparison."""

    def period_total(name: str, period: list[int]) -> Column:
        if name == "days":
            return lit(len(period) * days / 2)
        return sum_or_zero(when(col("half").isin(period), col(name))).cast("double")

    metrics = {
        "daily_pickups_per_zone": ("trips", "days"),
        "minutes_per_trip": ("minutes", "timed"),
        "minutes_per_mile": ("minutes", "miles"),
    }
    comparisons = {"fee": ([-2, -1], [0, 1]), "placebo": ([-2], [-1])}
    metric_structs = (
        struct(
            lit(metric).alias("metric"),
            lit(comparison).alias("comparison"),
            period_total(numerator, before).alias("amount_before"),
            period_total(denominator, before).alias("base_before"),
            period_total(numerator, after).alias("amount_after"),
            period_total(denominator, after).alias("base_after"),
        )
        for metric, (numerator, denominator) in metrics.items()
        for comparison, (before, after) in comparisons.items()
    )
    per_zone = half_periods.groupBy("pickup_location_id", "affected").agg(
        array(*metric_structs).alias("figures")
    )
    return per_zone.select("pickup_location_id", "affected", inline("figures"))


def estimate_fee_effect(
    trips: DataFrame,
    zones: DataFrame,
    start: date,
    weeks: int = 24,
    fee_share_threshold: float = 0.4,
) -> DataFrame:
    """Estimate the relative change in treated zones versus control zones, citywide and per borough.

    A zone is treated (`affected`) if more than `fee_share_threshold` of its pickups since `start` paid the fee.
    The `fee` comparison uses `weeks` weeks before and after `start`. The `placebo` comparison uses the two
    halves of the pre-period: an effect there means that the parallel trends assumption does not hold.
    An `effect` of 0.05 is a five percent increase; its 95% confidence interval uses standard errors clustered
    by zone. A borough is reported only if it has at least two treated and two control zones. Trips from a
    control zone into a treated zone are excluded because they also pay the fee.
    """
    totals = with_borough(
        _aggregate_zone_totals(
            _aggregate_half_periods(trips, start, 7 * weeks, fee_share_threshold),
            7 * weeks,
        ),
        zones,
    )
    totals = totals.withColumn("all_boroughs", explode(lit([True, False])))
    totals = totals.withColumn("borough", when(~col("all_boroughs"), col("borough")))

    def share(name: str) -> Column:
        return try_divide(
            name, F.sum(name).over(Window.partitionBy(*_RESULT_KEY, "affected"))
        )

    def group_sum(affected: bool, value: Column) -> Column:
        return F.sum(when(col("affected") == affected, value))

    def rate(affected: bool, period: str) -> Column:
        return try_divide(
            group_sum(affected, col(f"amount_{period}")),
            group_sum(affected, col(f"base_{period}")),
        )

    def variance(affected: bool) -> Column:
        num_zones = group_sum(affected, lit(1))
        return try_divide(
            group_sum(affected, col("influence") ** 2) * num_zones, num_zones - 1
        )

    # Each zone's influence on the log of its group's post/pre ratio.
    influence = (
        share("amount_after")
        - share("base_after")
        - share("amount_before")
        + share("base_before")
    )
    ratio = try_divide(
        rate(True, "after") * rate(False, "before"),
        rate(True, "before") * rate(False, "after"),
    )
    margin = exp(_Z_95 * sqrt(variance(True) + variance(False)))
    groups = {"affected": True, "other": False}
    periods = ("before", "after")
    return (
        totals.withColumn("influence", influence)
        .groupBy(_RESULT_KEY)
        .agg(
            *(
                count_if(col("affected") == flag).alias(f"{name}_zones")
                for name, flag in groups.items()
            ),
            *(
                rate(flag, period).alias(f"{name}_{period}")
                for name, flag in groups.items()
                for period in periods
            ),
            (ratio - 1).alias("effect"),
            (ratio / margin - 1).alias("effect_low"),
            (ratio * margin - 1).alias("effect_high"),
        )
        .where("least(affected_zones, other_zones) >= if(all_boroughs, 1, 2)")
    )
