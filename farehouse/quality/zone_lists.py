"""Preview a zone list before loading it. Reports use each zone's latest row, so a bad list affects all of them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, isnull, lit, when

from farehouse.functions.measures import trip_count
from farehouse.schemas import ZONE_TEXT_COLUMNS
from farehouse.warehouse import silver

# In order of precedence: the first column that differs determines the zone's change type.
_CHANGE_TYPE_BY_COLUMN = {
    "borough": "moved",
    "zone": "renamed",
    "service_zone": "relicensed",
}


def _select_text_columns(zones: DataFrame, prefix: str) -> DataFrame:
    text_columns = (col(name).alias(f"{prefix}_{name}") for name in ZONE_TEXT_COLUMNS)
    return zones.select("location_id", *text_columns, lit(True).alias(prefix))


def preview_changes(
    bronze_zones: DataFrame, zones: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return the zones that differ between the incoming `bronze_zones` and the current `zones`, with pickup counts.

    A zone missing from the incoming list is marked `omitted`; loading the list retains that zone's latest row.
    """
    incoming_zones = silver.current_zones(silver.trimmed_zones(bronze_zones))
    change_type = coalesce(
        when(isnull("old"), "added").when(isnull("new"), "omitted"),
        *(
            when(~equal_null(f"old_{name}", f"new_{name}"), label)
            for name, label in _CHANGE_TYPE_BY_COLUMN.items()
        ),
    )
    pickup_counts = trips.groupBy(col("pickup_location_id").alias("location_id")).agg(
        trip_count()
    )
    text_columns = [
        f"{prefix}_{name}" for name in ZONE_TEXT_COLUMNS for prefix in ("old", "new")
    ]
    return (
        _select_text_columns(zones, "old")
        .join(_select_text_columns(incoming_zones, "new"), "location_id", "full")
        .select("location_id", change_type.alias("change"), *text_columns)
        .dropna(subset="change")
        .join(pickup_counts, "location_id", "left")
        .fillna(0, "trips")
    )
