"""Parquet tables in the Spark catalog, with atomic writes.

Spark commits a write one directory at a time, and an overwrite clears a directory before filling it, so a crash
during the commit can lose rows. To avoid this, data is only ever written by insert. Each table is partitioned by
`write_id` below its declared partitions, and the single file that one task of a write adds to one partition is a
segment. To update rows, a write adds new segments and then drops the old ones; if it is interrupted in between, the
journal determines which segments are valid. Writers are serialized by the warehouse lease.
"""

import logging
import re
import secrets
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    spark_partition_id,
)

from farehouse.functions.keys import row_hash
from farehouse.operators.journal import (
    OpenWrite,
    Segment,
    UnfinishedWrite,
    abort_undecided_writes,
    list_unfinished_writes,
)
from farehouse.operators.lease import Lease
from farehouse.operators.tasks import MAX_PARTITION_BYTES_CONF, small_tasks
from farehouse.schemas import Columns, to_ddl
from farehouse.sources.filesystem import Location

# Partition column values as strings. A table without partition columns has the single partition ().
Partition = tuple[str, ...]

WRITE_ID = "write_id"
# Database location within a layer's folder. It holds no data.
CATALOG_FOLDER = "_catalog"

_log = logging.getLogger(__name__)


class WriteConflict(RuntimeError):
    """Another run cancelled this write or changed the segments it depends on. The write had no effect."""


class ReusedBatchId(ValueError):
    """An existing batch id was reused for different rows."""


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in_partitions(
    values: Column, partitions: Collection[Partition | Segment]
) -> Column:
    """Check whether an array of partition values matches one of the given partitions or segments."""
    return concat_ws("/", values).isin(
        ["/".join(partition) for partition in partitions]
    )


def _to_string_array(columns: Sequence[str]) -> Column:
    return array(*(col(name).cast("string") for name in columns)).cast("array<string>")


@dataclass(frozen=True)
class TableSpec:
    """Table definition. `bookkeeping` columns hold internal load metadata and are hidden from `Table.rows`."""

    layer: str
    name: str
    description: str
    columns: Columns
    bookkeeping: Columns = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    defaults: dict[str, str] = field(default_factory=dict)

    @property
    def stored_columns(self) -> Columns:
        """Declared and bookkeeping columns in catalog order, with the partition columns last."""
        columns = self.columns | self.bookkeeping
        data_cols = [name for name in columns if name not in self.partition_by]
        return {name: columns[name] for name in (*data_cols, *self.partition_by)}


class Table:
    """A stored table. Writes rebalance their input unless the caller indicates it is already well partitioned."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        database: str,
        folder: Location,
        lease: Lease,
    ):
        self.spark = spark
        self.spec = spec
        self.name = f"{database}.{spec.name}"
        self.location = folder / spec.name
        self._journal = folder / f"_journal/{spec.name}"
        # Holds the last completed write's id, so a session with its own catalog can detect other sessions' writes.
        self._last_write = folder / f"_journal/{spec.name}.last"
        self._known_write: str | None = None
        self._placeholder = folder / f"{CATALOG_FOLDER}/{spec.name}"
        self._lease = lease
        self._levels = (*spec.partition_by, WRITE_ID)

    def is_registered(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def is_stored(self) -> bool:
        return self.location.exists()

    def create(self, replace: bool = False) -> None:
        """Register the table if it is not in the catalog. Existing data at its location is kept unless `replace`."""
        was_stored = self.is_stored()
        if not self.is_registered():
            self._register()
        if replace and was_stored:
            with self.writing():
                self._drop(self._registered_segments())
                self.spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {quote_sql_string(str(self._placeholder))}"
                )
                self.spark.sql(f"DROP TABLE {self.name}")
                self._register()
                self._announce(secrets.token_hex(8))

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the exclusive write lease within a `with` block, bringing the table up to date first."""
        with self._lease.held():
            self.recover()
            yield

    def read(self) -> DataFrame:
        """Read the table, including its bookkeeping columns."""
        # The planner uses actual file sizes to choose joins only if there is a partition filter, even a no-op one.
        df = self.spark.table(self.name).where(f"{WRITE_ID} IS NOT NULL")
        invalid_segments = self._void_segments()
        return df.where(~self.in_segments(invalid_segments)) if invalid_segments else df

    def rows(self) -> DataFrame:
        """Read only the table's declared columns."""
        return self.read().select(*self.spec.columns)

    def segments(self) -> set[Segment]:
        return self._registered_segments() - self._void_segments()

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return {segment[:-1] for segment in self.segments()}

    def partition_values(self) -> Column:
        """Return an array column identifying each row's partition."""
        return _to_string_array(self.spec.partition_by)

    def segment_values(self) -> Column:
        """Return an array column identifying each stored row's segment."""
        return _to_string_array(self._levels)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that the rows of `df` map to, whether or not they exist yet."""
        partitions_df = (
            df.select(*self.spec.partition_by)
            .distinct()
            .select(self.partition_values())
        )
        return {tuple(values) for (values,) in partitions_df.collect()}

    def within(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate on the partition columns only, so that Spark prunes all other partitions."""
        return self._in_folders(self.spec.partition_by, partitions)

    def in_segments(self, segments: Collection[Segment]) -> Column:
        return self._in_folders(self._levels, segments)

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        self.replace(set(), df, rebalance)

    def append_once(
        self,
        batch_id: str,
        df: DataFrame,
        rebalance: bool = True,
        content: Collection[str] = (),
    ) -> DataFrame:
        """Idempotently append a batch to a table partitioned by batch_id, and return the stored batch.

        Raises ReusedBatchId if the batch already exists and an incoming row matches no stored row on the `content`
        columns, since skipping the batch would lose that row.
        """
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_id):
            raise ValueError(
                f"a batch id consists of letters, digits, '_', '.' and '-', got {batch_id!r}"
            )
        batch_id_index = self.spec.partition_by.index("batch_id")
        in_batch = col("batch_id") == batch_id
        with self.writing():
            if all(
                partition[batch_id_index] != batch_id for partition in self.partitions()
            ):
                self.append(df.withColumn("batch_id", lit(batch_id)), rebalance)
            # After compaction a row may exist only in another batch, so fall back to checking the whole table.
            elif content and all(
                self._lacks(df, content, predicate)
                for predicate in (in_batch, lit(True))
            ):
                raise ReusedBatchId(
                    f"{self.name} holds batch {batch_id} with other rows; give these a new id"
                )
            else:
                _log.info("%s holds batch %s already", self.name, batch_id)
        return self.read().where(in_batch)

    def overwrite(self, df: DataFrame) -> None:
        with self.writing():
            self.replace(self.segments(), df)

    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
        rebalance: bool = True,
    ) -> None:
        """Replace the rows of the given partitions with the result of applying `transform` to them."""
        with self.writing():
            stored_df = self.read().where(self.within(partitions)).drop(WRITE_ID)
            segments = {
                segment for segment in self.segments() if segment[:-1] in partitions
            }
            self.replace(segments, transform(stored_df), rebalance)

    def consolidate(self, most_writes: int) -> None:
        """Compact the partitions that contain rows from more than `most_writes` writes."""
        partition_writes = {
            (segment[:-1], segment[-1].partition("-")[0]) for segment in self.segments()
        }
        write_counts = Counter(partition for partition, _ in partition_writes)
        if fragmented_partitions := {
            partition
            for partition, count in write_counts.items()
            if count > most_writes
        }:
            self.rewrite(fragmented_partitions, lambda df: df)

    def replace(
        self, segments: Collection[Segment], df: DataFrame, rebalance: bool = True
    ) -> None:
        """Atomically insert `df` and drop the given segments. `df` may be derived from those segments."""
        df = self._conforming(df)
        write_id = secrets.token_hex(8)
        with self.writing():
            if segments and not self.segments().issuperset(segments):
                raise WriteConflict(f"another run has changed {self.name}")
            journal_entry = OpenWrite(self._journal, write_id, segments)
            self.insert(self.rebalanced(df) if rebalance else df, write_id)
            committed = journal_entry.commit()
            self._drop(segments if committed else self._written_by(write_id))
            self._announce(write_id)
            journal_entry.close()
            if not committed:
                raise WriteConflict(
                    f"another run took this write to {self.name} for dead and cancelled it"
                )
            _log.info(
                "%s: write %s is done and replaced %d segments",
                self.name,
                write_id,
                len(segments),
            )
            # Hadoop's committer publishes a failed job's orphaned files with the next job's, so no more can appear now.
            for write in self.recover():
                write.mark_swept()

    def rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` so that large partitions are split across files and small ones are written as one file."""
        return df.hint("rebalance", *self.spec.partition_by)

    def insert(self, df: DataFrame, write_id: str) -> None:
        """Write the data files for `replace`. Tasks are kept small because each sorts all its rows by partition."""
        df = df.withColumn(
            WRITE_ID, concat(lit(f"{write_id}-"), spark_partition_id().cast("string"))
        )
        if self.spec.cluster_by:
            df = df.sortWithinPartitions(*self._levels, *self.spec.cluster_by)
        with small_tasks(df.sparkSession, MAX_PARTITION_BYTES_CONF):
            df.write.insertInto(self.name)

    def catch_up(self) -> "Table":
        """Sync this session's catalog with writes completed by other sessions. No files are modified."""
        if self._known_write != self._latest_write():
            self._sync_partitions()
        return self

    def recover(self) -> list[UnfinishedWrite]:
        """Sync other sessions' writes and clean up interrupted ones, so that plain SQL sees the same rows as `read`."""
        with self._lease.held():
            unfinished_writes = abort_undecided_writes(self._journal)
            self.catch_up()
            if unfinished_writes:
                self._sync_partitions()
                _log.info(
                    "%s: tidying up after %d stopped writes",
                    self.name,
                    len(unfinished_writes),
                )
                self._drop(self._voided_by(unfinished_writes))
            return unfinished_writes

    def _conforming(self, df: DataFrame) -> DataFrame:
        expected_types, df = dict(self.spark.table(self.name).dtypes), df.select(
            *self.spec.stored_columns
        )
        if mismatched := [
            f"{name} {dtype}"
            for name, dtype in df.dtypes
            if dtype != expected_types.get(name)
        ]:
            raise TypeError(
                f"columns do not match the schema of {self.name}: {', '.join(mismatched)}"
            )
        return df

    def _in_folders(
        self, columns: Sequence[str], partitions: Collection[Partition | Segment]
    ) -> Column:
        """Build a partition filter: a typed IN list per column for metastore pruning, plus an exact tuple match."""
        if not columns or not partitions:
            return lit(bool(partitions))
        dtypes = self.spec.stored_columns | {WRITE_ID: "string"}
        in_clauses = []
        for name, values in zip(columns, zip(*partitions)):
            literals = (
                f"CAST({quote_sql_string(value)} AS {dtypes[name]})"
                for value in sorted(set(values))
            )
            in_clauses.append(f"{name} IN ({', '.join(literals)})")
        predicate = expr(" AND ".join(in_clauses))
        return (
            predicate & is_in_partitions(_to_string_array(columns), partitions)
            if len(columns) > 1
            else predicate
        )

    def _lacks(
        self, df: DataFrame, content: Collection[str], predicate: Column
    ) -> bool:
        """Check whether any row of `df` is missing from the filtered table. Matching checksums avoid a shuffle."""
        incoming, stored = (
            side.select(row_hash(content).alias("hash"))
            for side in (df, self.read().where(predicate))
        )
        checksum = F.count("*"), F.sum(col("hash").cast("decimal(28, 0)"))
        return (
            incoming.agg(*checksum).first() != stored.agg(*checksum).first()
            and not incoming.subtract(stored).isEmpty()
        )

    def _latest_write(self) -> str | None:
        return self._last_write.read_text() if self._last_write.exists() else None

    def _announce(self, write_id: str) -> None:
        self._last_write.update_text(write_id)
        self._known_write = write_id

    def _registered_segments(self) -> set[Segment]:
        paths = (
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        )
        return {
            tuple(folder.partition("=")[2] for folder in path.split("/"))
            for path in paths
        }

    def _written_by(self, write_id: str) -> set[Segment]:
        return {
            segment
            for segment in self._registered_segments()
            if segment[-1].startswith(write_id)
        }

    def _voided_by(self, unfinished_writes: list[UnfinishedWrite]) -> set[Segment]:
        registered = self._registered_segments() if unfinished_writes else set()
        return {
            segment
            for segment in registered
            if any(write.voids(segment) for write in unfinished_writes)
        }

    def _void_segments(self) -> set[Segment]:
        return self._voided_by(list_unfinished_writes(self._journal))

    def _drop(self, segments: Collection[Segment]) -> None:
        """Drop the segments in a single DDL statement, which does not trigger a Spark job."""
        if segments:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(self._partition_clause, segments))}"
            )

    def _partition_clause(self, segment: Segment) -> str:
        values = (
            f"{name} = {quote_sql_string(value)}"
            for name, value in zip(self._levels, segment, strict=True)
        )
        return f"PARTITION ({', '.join(values)})"

    def _sync_partitions(self) -> None:
        latest_write_id = self._latest_write()
        self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        self._known_write = latest_write_id

    def _register(self) -> None:
        """Register a managed table, whether its location is new or was populated by another session.

        Spark refuses to create a managed table over existing files, so it is created empty and then pointed at them.
        Parquet v2 delta-encodes increasing numbers and stores string ids separately from their lengths.
        """
        spec = self.spec
        columns = {
            name: (
                f"{dtype} DEFAULT {spec.defaults[name]}"
                if name in spec.defaults
                else dtype
            )
            for name, dtype in spec.stored_columns.items()
        }
        self.spark.sql(f"""
            CREATE TABLE {self.name} ({to_ddl(columns)}, {WRITE_ID} string DEFAULT 'manual')
            USING parquet
            OPTIONS (compression 'zstd', 'parquet.writer.version' 'PARQUET_2_0')
            PARTITIONED BY ({", ".join(self._levels)})
            COMMENT {quote_sql_string(spec.description)}
            TBLPROPERTIES (
                'farehouse.bookkeeping' = '{",".join([*spec.bookkeeping, WRITE_ID])}',
                'farehouse.clusterBy' = '{",".join(spec.cluster_by)}'
            )
        """)
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {quote_sql_string(str(self.location))}"
        )
        if self.is_stored():
            self._sync_partitions()
        else:
            self.location.make_folder()
