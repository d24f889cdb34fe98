"""Peer-group anomaly scoring for trips, used to detect meter faults and overcharging."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    first,
    floor,
    greatest,
    hour,
    isnull,
    lit,
    log1p,
    posexplode,
    signum,
    sqrt,
    struct,
    to_date,
    when,
    xxhash64,
)

from farehouse.functions.measures import non_negative_or_null, duration_seconds
from farehouse.functions.times import is_weekend
from farehouse.operators.joins import broadcast_if_small
from farehouse.operators.quantiles import exact_percentiles
from farehouse.operators.scratch import materialize
from farehouse.reports.zones import ROUTE_KEY
from farehouse.schemas import TRIP_KEY

# Score assigned to a fare or distance that is null, negative or non-finite.
INVALID_MEASURE_SCORE = 6.0

# Measures are compared on a log scale, quantized to steps of one percent.
_LOG_SCALE_FACTOR = 100
# Lower bound on the spread, in log-scale steps, because flat fares have zero spread.
_MIN_SPREAD = 10
_NORMAL_IQR = 1.349
# Key of the peer group that contains all trips.
_GLOBAL_GROUP_KEY = 0
_BASELINE_SCHEMA = "struct<median: bigint, spread: double>"
_OUTPUT_COLUMNS = (*TRIP_KEY, "fare_amount", "trip_distance")


class _PeerGrouping(NamedTuple):
    """Peer group definition for one measure: trips with the same `key` are peers."""

    measure: str
    key: Column


def _log_scaled_measures() -> dict[str, Column]:
    raw = {
        "fare": non_negative_or_null("fare_amount"),
        "duration": duration_seconds(),
        "distance": non_negative_or_null("trip_distance"),
        # Ingestion lag in whole years, which flags clock errors but not late-arriving data.
        "clock": floor(
            (datediff("ingestion_date", to_date("pickup_datetime")) + 1) / 366
        ),
    }
    return {
        name: floor(_LOG_SCALE_FACTOR * signum(value) * log1p(F.abs(value)))
        for name, value in raw.items()
    }


def _build_peer_groupings() -> list[_PeerGrouping]:
    """Return each measure's peer groupings, ordered from most specific to global."""
    bucket = floor(8 * log1p(non_negative_or_null("trip_distance")))
    global_key = lit(_GLOBAL_GROUP_KEY).cast("bigint")
    peer_keys = {
        "fare": [xxhash64("rate_code", bucket), xxhash64(bucket)],
        "duration": [
            xxhash64(hour("pickup_datetime"), is_weekend("pickup_datetime"), bucket),
            xxhash64(bucket),
        ],
        "distance": [xxhash64(*ROUTE_KEY, isnull(ROUTE_KEY[0]))],
        "clock": [],
    }
    return [
        _PeerGrouping(measure, key)
        for measure, keys in peer_keys.items()
        for key in (*keys, global_key)
    ]


def _compute_baselines(
    df: DataFrame, groupings: list[_PeerGrouping], min_peers: int
) -> DataFrame:
    """Compute the median and spread of each global or sufficiently large peer group, for all groupings in one pass."""
    values = array(*(grouping.measure for grouping in groupings))
    exploded = df.select(
        posexplode("peer_keys").alias("grouping", "key"), values.alias("values")
    )
    exploded = exploded.select(
        "grouping", "key", col("values")[col("grouping")].alias("value")
    ).dropna()
    spread = greatest((col("high") - col("low")) / _NORMAL_IQR, lit(_MIN_SPREAD))
    return (
        exact_percentiles(
            exploded,
            ["grouping", "key"],
            "value",
            {"low": 25, "median": 50, "high": 75},
        )
        .where((col("count") >= min_peers) | (col("key") == _GLOBAL_GROUP_KEY))
        .select(
            "grouping", "key", struct("median", spread.alias("spread")).alias("norm")
        )
    )


def _with_baselines(
    df: DataFrame, baselines: DataFrame, num_groupings: int
) -> DataFrame:
    """Add a `norm_<index>` column per grouping. A grouping with one baseline uses a literal to avoid a join."""
    grouping_stats = (
        baselines.groupBy("grouping")
        .agg(count("*"), first("key"), first("norm"))
        .collect()
    )
    df = df.withColumns(
        {
            f"norm_{index}": lit(None).cast(_BASELINE_SCHEMA)
            for index in range(num_groupings)
        }
    )
    for index, size, key, baseline in grouping_stats:
        name = f"norm_{index}"
        peer_key = col("peer_keys")[index]
        if size == 1:
            df = df.withColumn(
                name,
                when(
                    peer_key == key, struct(*map(lit, baseline)).cast(_BASELINE_SCHEMA)
                ),
            )
        else:
            lookup = baselines.where(col("grouping") == index).select(
                "key", col("norm").alias(name)
            )
            df = (
                df.drop(name)
                .withColumn("key", peer_key)
                .join(broadcast_if_small(lookup, size), "key", "left")
            )
    return df


def _robust_z_score(measure: str, groupings: list[_PeerGrouping]) -> Column:
    """Return the measure's robust z-score against the most specific baseline available."""
    baseline = coalesce(
        *(
            f"norm_{index}"
            for index, grouping in enumerate(groupings)
            if grouping.measure == measure
        )
    )
    return ((col(measure) - baseline["median"]) / baseline["spread"]).alias(
        f"{measure}_deviation"
    )


def _score_component(measure: str) -> Column:
    z_score = col(f"{measure}_deviation")
    reason = (
        when(z_score >= 0, f"{measure}_high")
        .when(z_score < 0, f"{measure}_low")
        .otherwise(f"{measure}_broken")
    )
    return struct(
        coalesce(F.abs(z_score), lit(INVALID_MEASURE_SCORE)).alias("size"),
        reason.alias("reason"),
    )


def compute_anomaly_scores(trips: DataFrame, min_peers: int = 20) -> DataFrame:
    """Return each silver trip with four signed deviations, their L2 norm as `anomaly_score`, and the main `reason`.

    Fares are compared by rate code and distance, durations by hour and distance, distances by route, and
    ingestion lag across all trips. Deviations are robust z-scores based on the median and IQR, so outliers
    do not distort the baseline. A group with fewer than `min_peers` trips falls back to a broader one.
    Typical trips score about 2; scores above 5 are worth reviewing.
    """
    measures = _log_scaled_measures()
    groupings = _build_peer_groupings()
    peer_keys = array(*(grouping.key for grouping in groupings)).alias("peer_keys")
    df = materialize(
        trips.select(
            *_OUTPUT_COLUMNS,
            peer_keys,
            *(value.alias(name) for name, value in measures.items()),
        )
    )
    baselines = materialize(_compute_baselines(df, groupings, min_peers))
    df = _with_baselines(df, baselines, len(groupings))
    components = [_score_component(name) for name in measures]
    return df.select(
        *_OUTPUT_COLUMNS, *(_robust_z_score(name, groupings) for name in measures)
    ).withColumns(
        {
            "anomaly_score": sqrt(
                sum(component["size"] ** 2 for component in components)
            ),
            "reason": greatest(*components)["reason"],
        }
    )
