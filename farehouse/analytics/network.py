"""Graph analytics with zones as nodes. Trips are first aggregated into one edge per route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from farehouse.functions.measures import duration_seconds, sum_columns
from farehouse.operators import graphs
from farehouse.operators.quantiles import exact_percentiles
from farehouse.operators.scratch import materialize

_EDGE_KEY = ["source", "target"]


def _filter_interzone_trips(trips: DataFrame) -> DataFrame:
    interzone_trips = trips.where("pickup_location_id != dropoff_location_id")
    return interzone_trips.withColumnsRenamed(
        {"pickup_location_id": "source", "dropoff_location_id": "target"}
    )


def _build_flow_edges(trips: DataFrame) -> DataFrame:
    return (
        _filter_interzone_trips(trips)
        .groupBy(_EDGE_KEY)
        .agg(count("*").alias("weight"))
    )


def compute_zone_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each zone's PageRank, weighted by trip count, along with its outbound and inbound trip counts."""
    edges = materialize(_build_flow_edges(trips))
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, trips_out, trips_in)"
    )
    volumes = endpoints.groupBy("node").agg(*sum_columns("trips_out", "trips_in"))
    return volumes.join(graphs.pagerank(edges), "node").withColumnRenamed(
        "node", "location_id"
    )


def compute_shortest_travel_times(
    trips: DataFrame, min_trips: int = 3, min_seconds: int = 60
) -> DataFrame:
    """Compute all-pairs shortest paths over routes with at least `min_trips` trips, weighted by median duration."""
    durations = (
        _filter_interzone_trips(trips)
        .withColumn("seconds", duration_seconds())
        .where(col("seconds") >= min_seconds)
    )
    medians = exact_percentiles(durations, _EDGE_KEY, "seconds", {"cost": 50})
    edges = materialize(medians.where(col("count") >= min_trips).drop("count"))
    return (
        graphs.shortest_paths(edges)
        .join(edges.withColumnRenamed("cost", "direct_seconds"), _EDGE_KEY, "left")
        .toDF(
            "from_location_id",
            "to_location_id",
            "fastest_seconds",
            "legs",
            "direct_seconds",
        )
    )


def detect_service_areas(trips: DataFrame) -> DataFrame:
    """Run community detection on the undirected trip graph; return each zone's community and the overall modularity."""
    undirected_edges = _build_flow_edges(trips).selectExpr(
        "stack(2, source, target, target, source) AS (node, other)", "weight"
    )
    graph = materialize(undirected_edges)
    labels, modularity = graphs.communities(graph)
    return (
        graph.groupBy("node")
        .agg(F.sum("weight").alias("trips"))
        .join(labels, "node")
        .withColumn("modularity", lit(modularity))
        .withColumnRenamed("node", "location_id")
    )
