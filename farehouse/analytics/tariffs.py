"""Meter tariff estimation by linear regression on charged fares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_pop, sqrt, var_pop, when

from farehouse.functions.codes import STANDARD_RATE
from farehouse.functions.measures import duration_seconds, pickup_month, trip_count

# Trips above these bounds are treated as meter faults and excluded from the fit.
UPPER_BOUNDS = {"miles": 100, "minutes": 180, "fare": 1000}
# Distance and duration are treated as collinear when 1 - r^2 between them is at or below this value.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_monthly_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit base fare, price per mile and price per minute to each month's standard-rate trips by least squares.

    A single aggregation computes the monthly means and covariances, and both slopes are solved in closed form.
    The coefficients are null when there is no unique solution.
    """
    eligible = trips.where(col("rate_code") == STANDARD_RATE).select(
        pickup_month(),
        col("trip_distance").alias("miles"),
        (duration_seconds() / 60).alias("minutes"),
        col("fare_amount").alias("fare"),
    )
    for name, upper_bound in UPPER_BOUNDS.items():
        eligible = eligible.where((col(name) > 0) & (col(name) <= upper_bound))

    var_miles = var_pop("miles")
    var_minutes = var_pop("minutes")
    covariance = covar_pop("miles", "minutes")
    cov_fare_miles = covar_pop("fare", "miles")
    cov_fare_minutes = covar_pop("fare", "minutes")
    determinant = var_miles * var_minutes - covariance * covariance
    both_vary = (F.min("miles") < F.max("miles")) & (
        F.min("minutes") < F.max("minutes")
    )
    determinant = when(
        both_vary & (determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes),
        determinant,
    )
    per_mile = (
        cov_fare_miles * var_minutes - cov_fare_minutes * covariance
    ) / determinant
    per_minute = (
        cov_fare_minutes * var_miles - cov_fare_miles * covariance
    ) / determinant
    residual_variance = (
        var_pop("fare") - per_mile * cov_fare_miles - per_minute * cov_fare_minutes
    )
    return (
        eligible.groupBy("pickup_month")
        .agg(
            trip_count(),
            (avg("fare") - per_mile * avg("miles") - per_minute * avg("minutes")).alias(
                "base_fare"
            ),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            sqrt(when(residual_variance < 0, 0.0).otherwise(residual_variance)).alias(
                "rmse"
            ),
        )
        .where(col("trips") >= min_trips)
    )
