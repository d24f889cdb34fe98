"""Data quality fault counts per vendor over sliding windows of ingestion time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, window
from pyspark.sql.streaming import DataStreamWriter

from farehouse.operators.tables import TableSpec
from farehouse.quality.rules import trip_fault_conditions
from farehouse.streaming.files import build_batch_writer
from farehouse.warehouse.catalog import Warehouse

VENDOR_FAULTS = TableSpec(
    "gold",
    "vendor_faults",
    "Delivered rows and their faults per vendor and four-week window of load time",
    {
        "window_start": "timestamp_ntz",
        "vendor_id": "bigint",
        "row_count": "bigint",
        "bad_times": "bigint",
        "null_location": "bigint",
        "null_passengers": "bigint",
    },
)


def vendor_faults(deliveries: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that updates VENDOR_FAULTS. Windows align to the Unix epoch, so one starts every Thursday.

    The state is only one row per week and vendor, so Spark retains all of it and each batch overwrites the table.
    """
    faults = trip_fault_conditions()
    table = warehouse[VENDOR_FAULTS]
    counts = (
        deliveries.groupBy(
            window("ingestion_ts", "28 days", "7 days"),
            col("vendorid").alias("vendor_id"),
        )
        .agg(
            count("*").alias("row_count"),
            count_if(faults["bad_times"]).alias("bad_times"),
            count_if(faults["null_location"]).alias("null_location"),
            count_if(isnull("passenger_count")).alias("null_passengers"),
        )
        .withColumn("window_start", col("window.start"))
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        table.overwrite(batch_df)

    return build_batch_writer(
        counts, warehouse, "vendor_faults", [VENDOR_FAULTS], write_batch
    ).outputMode("complete")
