"""Intermediate results, materialized in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farehouse.sources.filesystem import Location, OwnedFolder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    folder = OwnedFolder(
        Location(spark, _get_scratch_root(spark)), f"farehouse-{label}"
    )
    folder.remove_on_exit()
    return folder


def _materialize_to_parquet(rows: DataFrame, folder: Location) -> DataFrame:
    path = f"{folder}/data"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared temporary folder that is deleted when the Spark application exits."""
    return str(_create_scratch_folder(spark, label))


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage and giving the planner an accurate size."""
    return _materialize_to_parquet(
        rows, _create_scratch_folder(rows.sparkSession, "rows")
    )


class Scratch:
    """Context manager for materialized DataFrames. Each is deleted when released or when the context exits."""

    def __init__(self):
        self._kept: dict[DataFrame, OwnedFolder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._kept)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Like `materialize`, but track the result for cleanup by this context."""
        folder = _create_scratch_folder(rows.sparkSession, "rows")
        try:
            materialized_df = _materialize_to_parquet(rows, folder)
        except BaseException:
            folder.remove()
            raise
        self._kept[materialized_df] = folder
        return materialized_df

    def release(self, *materialized_dfs: DataFrame) -> None:
        for df in materialized_dfs:
            self._kept.pop(df).remove()

    def hand_over(self, materialized_df: DataFrame) -> DataFrame:
        """Detach a result from this context so that it stays available until the application exits."""
        del self._kept[materialized_df]
        return materialized_df

    def advance(self, previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
        """Materialize the next iteration's state and release the previous one."""
        next_df = self.keep(next_df)
        self.release(previous_df)
        return next_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for one `with` block, so that a long-running stream does not accumulate temporary files."""
    with Scratch() as scratch:
        yield scratch.keep(rows)
