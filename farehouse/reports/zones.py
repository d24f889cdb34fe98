"""Zone attribute lookups for reports."""

from pyspark.sql import DataFrame

ROUTE_KEY = ["pickup_location_id", "dropoff_location_id"]


def with_borough(
    df: DataFrame, zones: DataFrame, endpoint: str = "pickup", name: str = "borough"
) -> DataFrame:
    """Add the borough of each row's pickup or dropoff zone. Null or unmatched zone IDs get a null borough."""
    join_key = f"{endpoint}_location_id"
    return df.join(
        zones.select("location_id", "borough").toDF(join_key, name), join_key, "left"
    )
