"""Near-duplicate detection for trips that were resent with slightly shifted timestamps and got different trip ids.

Two trips match if they share a vendor and route and both timestamps are within a tolerance. To avoid pairwise
comparison, (pickup, dropoff) times are bucketed into a grid of square cells one tolerance wide, so all trips in
a cell match. Running minima and maxima determine whether adjacent cells contain a match. Duplicate groups are
the connected components of the cell graph, in which each cell has at most eight neighbours.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
)

from farehouse.functions.times import SECOND, to_micros, slot
from farehouse.operators.graphs import connected_components
from farehouse.operators.scratch import materialize
from farehouse.operators.timeline import sub_block_of
from farehouse.schemas import TRIP_KEY

_BLOCKING_KEY = ["pickup_location_id", "dropoff_location_id", "vendor_id"]
_CELL_KEY = ["x", "y", *_BLOCKING_KEY]
_TILE_CELLS = 1024
# Half of the eight neighbour offsets, so each pair of adjacent cells is checked once.
_NEIGHBOUR_OFFSETS = [[0, 1], [1, -1], [1, 0], [1, 1]]


def _find_candidate_cells(points: DataFrame) -> DataFrame:
    """Return the cells that may contain duplicates, each with a `node` id. This prunes most trips.

    A cell is a candidate if it contains multiple distinct trips, if its tile has another cell in the same or an
    adjacent grid column, or if it is on the tile boundary, where a neighbour could be in another tile.
    """
    x, y = col("x"), col("y")
    tile_window = Window.partitionBy(
        slot(x, _TILE_CELLS), slot(y, _TILE_CELLS), *_BLOCKING_KEY
    ).orderBy("x", "y")
    has_neighbour = (x - lag(x).over(tile_window) <= 1) | (
        lead(x).over(tile_window) - x <= 1
    )
    on_boundary = pmod(x + 1, lit(_TILE_CELLS)).isin(0, 1) | pmod(
        y + 1, lit(_TILE_CELLS)
    ).isin(0, 1)
    return (
        points.groupBy(_CELL_KEY)
        .agg(
            ((F.min("start") < F.max("start")) | (F.min("end") < F.max("end"))).alias(
                "several"
            )
        )
        .withColumn("crowded", col("several") | has_neighbour | on_boundary)
        .where("crowded")
        .select(*_CELL_KEY, monotonically_increasing_id().alias("node"))
    )


def _build_cell_edges(points: DataFrame, tolerance: int) -> DataFrame:
    """Build edges (a, b) between the node ids of cells that contain matching trips.

    Each distinct pickup time emits a probe row into four adjacent cells. A probe's sort key is its pickup time plus
    the tolerance, so its window covers exactly the trips whose pickup is within tolerance. To handle skew from
    heavily duplicated trips, each cell is sorted in small sub-blocks; earlier sub-blocks are matched through one
    summary row each.
    """
    pickups = points.groupBy(*_CELL_KEY, "node", "start").agg(
        F.min("end").alias("low"), F.max("end").alias("high")
    )
    offset = col("step")
    exploded = (
        pickups.select("*", explode(lit([[0, 0], *_NEIGHBOUR_OFFSETS])).alias("step"))
        .withColumns(
            {
                "x": col("x") + offset[0],
                "y": col("y") + offset[1],
                "is_probe": offset != lit([0, 0]),
            }
        )
        .withColumn(
            "place", col("start") + when(col("is_probe"), tolerance).otherwise(0)
        )
        .withColumn("piece", sub_block_of(col("place")))
    )
    summaries = exploded.groupBy(*_CELL_KEY, "piece", "node", "is_probe")
    summaries = summaries.agg(F.min("low").alias("low"), F.max("high").alias("high"))
    sub_block_window = Window.partitionBy("piece", *_CELL_KEY).orderBy("place")
    preceding_window = (
        Window.partitionBy(_CELL_KEY)
        .orderBy("piece")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        _match_probes(exploded, sub_block_window, tolerance)
        .union(_match_probes(summaries, preceding_window, tolerance))
        .distinct()
    )


def _match_probes(df: DataFrame, window: WindowSpec, tolerance: int) -> DataFrame:
    """Return an edge for each probe within tolerance of the dropoff range of the non-probe rows in its window."""
    is_probe = col("is_probe")
    window_aggs = {
        "b": F.max(when(~is_probe, col("node"))).over(window),
        "least": F.min(when(~is_probe, col("low"))).over(window),
        "greatest": F.max(when(~is_probe, col("high"))).over(window),
    }
    is_match = (col("least") <= col("high") + tolerance) & (
        col("greatest") >= col("low") - tolerance
    )
    return (
        df.withColumns(window_aggs)
        .where(is_probe & is_match)
        .select(col("node").alias("a"), "b")
    )


def find_near_duplicates(trips: DataFrame, tolerance: int = 10 * SECOND) -> DataFrame:
    """Return each trip that has a near-duplicate, with its group's size and the timestamps of the group's first trip.

    `trips` must contain the key columns and may contain exact duplicates. `tolerance` is in microseconds.
    """
    points = (
        trips.dropna(subset=_BLOCKING_KEY)
        .select(*TRIP_KEY)
        .withColumns(
            {
                "start": to_micros(col("pickup_datetime")),
                "end": to_micros(col("dropoff_datetime")),
            }
        )
        .withColumns(
            {"x": slot(col("start"), tolerance), "y": slot(col("end"), tolerance)}
        )
    )
    # Materialize the cells because their node ids are non-deterministic and could change if a task is recomputed.
    candidates = materialize(
        points.join(materialize(_find_candidate_cells(points)), _CELL_KEY).distinct()
    )
    components = connected_components(_build_cell_edges(candidates, tolerance))
    members = candidates.join(components, "node", "left").withColumn(
        "group", coalesce("component", "node")
    )
    times = struct(
        col("pickup_datetime").alias("group_pickup"),
        col("dropoff_datetime").alias("group_dropoff"),
    )
    groups = members.groupBy("group").agg(
        F.min(times).alias("first"), count("*").alias("group_size")
    )
    return members.join(materialize(groups.where("group_size > 1")), "group").select(
        *TRIP_KEY, "first.*", "group_size"
    )
