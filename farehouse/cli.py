"""Command-line interface. Each command runs as one Spark application, started by a scheduler or manually."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from farehouse.functions.fingerprint import fingerprint_udf
from farehouse.operators.lease import DEFAULT_ACQUIRE_TIMEOUT, LeaseUnavailable
from farehouse.operators.scratch import materialize
from farehouse.operators.tables import ReusedBatchId, WriteConflict
from farehouse.plans import all_jobs
from farehouse.plans.inputs import StoredLayers
from farehouse.quality import checks
from farehouse.session import build_session
from farehouse.sources.trip_files import read_trip_files
from farehouse.streaming import demand, drain, ingest, monitor, revenue, watch
from farehouse.warehouse import Warehouse, bronze, maintenance, marts, revisions, run
from farehouse.warehouse.catalog import (
    REJECTED_TRIPS,
    SILVER_TRIPS,
    TABLES,
    MissingTable,
)
from farehouse.warehouse.copies import REMOVED_DUPLICATES
from farehouse.warehouse.rollback import WITHDRAWALS

Options = argparse.Namespace


def _build_star_stream(deliveries: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    # Load pending zone lists from bronze into the dimension first, so streamed trips can resolve their location keys.
    run.run_batch(warehouse, "catch-up")
    return ingest.into_star(deliveries, warehouse)


def _build_borough_revenue_stream(
    deliveries: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    return revenue.borough_revenue(
        deliveries, warehouse, materialize(StoredLayers(warehouse).zones)
    )


STREAMS = {
    "star": _build_star_stream,
    "bronze": ingest.into_bronze,
    "hourly-demand": demand.hourly_demand,
    "busy-periods": demand.busy_periods,
    "borough-revenue": _build_borough_revenue_stream,
    "reversals": revenue.reversal_matches,
    "vendor-faults": monitor.vendor_faults,
}


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse, options.name, options.wait)
    if not warehouse.exists():
        raise SystemExit(f"there is no warehouse at {warehouse.location}")
    return warehouse


def _init(spark: SparkSession, options: Options) -> DataFrame:
    """Create the three layers and their eight tables."""
    warehouse = Warehouse(spark, options.warehouse, options.name, options.wait)
    derived_specs = [
        spec
        for spec in (WITHDRAWALS, REMOVED_DUPLICATES, *marts.MARTS)
        if warehouse[spec].is_stored()
    ]
    return warehouse.create(
        *TABLES, REJECTED_TRIPS, *derived_specs, replace=options.replace
    ).describe()


def _load_trips(spark: SparkSession, options: Options) -> None:
    """Append trip files to an existing bronze table and quarantine rejected rows, without updating silver or gold."""
    bronze.load_trip_files(
        options.trips, _open_warehouse(spark, options), options.batch_id
    )


def _load_table(spark: SparkSession, options: Options) -> None:
    """Append valid rows from trip files to an existing catalog table. With --checkpoints, load only new files."""
    if options.checkpoints:
        ingest.load_feeds(spark, options.trips, options.table, options.checkpoints)
    else:
        bronze.load_trip_files(options.trips, bronze.NamedTable(spark, options.table))


def _run(spark: SparkSession, options: Options) -> DataFrame:
    """Load trip files and zone lists through all layers. Rerun with the same batch id to resume an interrupted run."""
    file_kwargs = {"trip_files": options.trips, "zone_files": options.zones}
    warehouse_kwargs = {"name": options.name, "patience": options.wait}
    return run.get_status(
        run.run_files(
            spark,
            options.warehouse,
            options.batch_id,
            **file_kwargs,
            **warehouse_kwargs,
        )
    )


def _stream(spark: SparkSession, options: Options) -> None:
    """Incrementally process new trip files from an input folder."""
    deliveries = watch(spark, options.inbox, options.files_per_batch)
    writer = STREAMS[options.into](deliveries, _open_warehouse(spark, options))
    if options.every is None:
        drain(writer)
    else:
        writer.trigger(processingTime=options.every).start().awaitTermination()


def _backfill(spark: SparkSession, options: Options) -> DataFrame:
    """Backfill archived trip files whose load timestamps are below the high-water marks."""
    return revisions.add_archive(
        _open_warehouse(spark, options),
        options.batch_id,
        read_trip_files(spark, options.trips, options.loaded_at),
    )


def _rollback(spark: SparkSession, options: Options) -> DataFrame:
    """Roll back the loads in a time range from silver and gold. The rows remain in bronze."""
    return revisions.withdraw(
        _open_warehouse(spark, options), options.since, options.before
    )


def _repair(spark: SparkSession, options: Options) -> DataFrame:
    """Fill in the fact table's missing location keys for late-arriving zones."""
    warehouse = _open_warehouse(spark, options)
    with warehouse.lease.held():
        return maintenance.repair_location_keys(
            warehouse.open(), warehouse[SILVER_TRIPS].read()
        )


def _compact(spark: SparkSession, options: Options) -> None:
    """Remove exact duplicates from bronze and compact small files in silver and the star schema."""
    warehouse = _open_warehouse(spark, options).open()
    maintenance.compact_bronze(warehouse)
    maintenance.merge_small_files(warehouse)


def _marts(spark: SparkSession, options: Options) -> None:
    """Refresh the current zones, the daily summary and the flat export."""
    marts.refresh_all(_open_warehouse(spark, options))


def _status(spark: SparkSession, options: Options) -> DataFrame:
    """Show each table's row count, high-water mark and revenue."""
    return run.get_status(_open_warehouse(spark, options).create())


def _check(spark: SparkSession, options: Options) -> DataFrame:
    """Validate the star schema against silver and fail if any invariant is violated."""
    layers = StoredLayers(_open_warehouse(spark, options))
    results_df = materialize(checks.check_star_integrity(layers.star, layers.trips))
    if violations := checks.get_invariant_violations(results_df):
        raise SystemExit(f"the star schema is broken: {violations}")
    return results_df


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run a Spark SQL query using unqualified table names. The farm_fingerprint(text) UDF is available."""
    warehouse = _open_warehouse(spark, options)
    for spec in (*TABLES, REJECTED_TRIPS, *marts.MARTS):
        if warehouse[spec].is_stored():
            warehouse.existing(spec).rows().createOrReplaceTempView(spec.name)
    spark.udf.register("farm_fingerprint", fingerprint_udf())
    return spark.sql(options.query)


def _job(spark: SparkSession, options: Options) -> DataFrame:
    """Run a built-in job on a folder of input tables. Read-only jobs can also run on a warehouse."""
    return all_jobs()[options.job](spark, options.folder)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farehouse",
        description="A bronze / silver / gold warehouse for taxi trips.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, action: Callable, needs_warehouse: bool = True
    ) -> Callable:
        """Register a subcommand and return its `add_argument` method."""
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(action), description=_get_doc_summary(action)
        )
        subparser.set_defaults(action=action)
        if needs_warehouse:
            subparser.add_argument(
                "warehouse", help="the folder that holds the warehouse"
            )
            subparser.add_argument(
                "--name", help="prefix of its three databases in the catalog"
            )
            wait_help = "how long to wait for another run that is writing"
            subparser.add_argument(
                "--wait",
                type=float,
                default=DEFAULT_ACQUIRE_TIMEOUT,
                metavar="SECONDS",
                help=wait_help,
            )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print otherwise",
        )
        return subparser.add_argument

    add_arg = add_command("init", _init)
    add_arg(
        "--replace",
        action="store_true",
        help="empty the tables and marts; streams still remember their files",
    )

    add_arg = add_command("load-trips", _load_trips)
    add_arg("trips", nargs="+", help="Parquet files, folders or patterns")
    add_arg("--batch-id", help="a batch with an id is stored only once")

    add_arg = add_command("load-table", _load_table, needs_warehouse=False)
    add_arg("table", help="its name in the catalog; columns are matched by name")
    add_arg("trips", nargs="+", help="Parquet folders or patterns, one per feed")
    add_arg(
        "--checkpoints",
        help="stream the feeds, and remember their finished files in this folder",
    )

    add_arg = add_command("run", _run)
    add_arg(
        "--batch-id", required=True, help="names the batch, which is stored only once"
    )
    add_arg("--trips", nargs="+", default=(), help="Parquet files, folders or patterns")
    add_arg("--zones", nargs="+", default=(), help="CSV or .parquet files")

    add_arg = add_command("stream", _stream)
    add_arg("inbox", help="the folder or pattern to watch")
    add_arg("--into", choices=STREAMS, default="star", help="what to keep current")
    add_arg("--files-per-batch", type=int)
    add_arg(
        "--every",
        metavar="INTERVAL",
        help="keep running and look again after, say, '5 minutes'",
    )

    add_arg = add_command("backfill", _backfill)
    add_arg("trips", nargs="+", help="Parquet files, folders or patterns")
    add_arg(
        "--batch-id", required=True, help="names the batch, which is stored only once"
    )
    add_arg(
        "--loaded-at",
        type=datetime.fromisoformat,
        help="the stamp for files that carry none",
    )

    add_arg = add_command("rollback", _rollback)
    add_arg(
        "--since",
        type=datetime.fromisoformat,
        required=True,
        help="the first stamp to withdraw",
    )
    add_arg(
        "--before",
        type=datetime.fromisoformat,
        required=True,
        help="the first stamp to keep again",
    )

    add_command("repair", _repair)
    add_command("compact", _compact)
    add_command("marts", _marts)
    add_command("status", _status)
    add_command("check", _check)

    add_arg = add_command("sql", _sql)
    add_arg("query")

    add_arg = add_command("job", _job, needs_warehouse=False)
    add_arg(
        "job", choices=all_jobs(), metavar="job", help="a name from 'farehouse jobs'"
    )
    add_arg("folder")

    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in all_jobs().items():
            print(f"{name:32}{_get_doc_summary(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    try:
        result_df = options.action(spark or build_session(), options)
    except (LeaseUnavailable, MissingTable, ReusedBatchId, WriteConflict) as error:
        raise SystemExit(str(error)) from error
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(options.show, truncate=False)
