"""Limit the memory usage of Python workers, which run outside the executor heap and are reused across tasks."""

from collections.abc import Callable
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Spark's default is 64 MB, and several off-heap copies of a batch are held while it is transferred to Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def in_small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to lower the session's Arrow batch size for full-text rows, unless it is already configured."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if spark.conf.get(_BATCH_SETTING, None) is None:
            spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
        return job(spark, *args, **kwargs)

    return wrapper


def release_memory() -> None:
    """Release unused memory to the OS. The Arrow and NumPy allocators otherwise each retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
