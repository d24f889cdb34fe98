"""Task size limits for jobs that sort or group each task's entire input.

Spark sizes tasks by compressed bytes, and a trip record is over ten times larger in memory than in a Parquet file.
"""

import re
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

TASK_BYTES = 16 * 2**20
MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_lock = threading.Lock()
_active_overrides: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


@contextmanager
def small_tasks(spark: SparkSession, setting: str) -> Iterator[None]:
    """Temporarily cap a size setting at TASK_BYTES. If contexts overlap, the last to exit restores the old value."""
    key = spark, setting
    with _lock:
        size = spark.conf.get(setting, None)
        if size is None or _parse_byte_size(size) > TASK_BYTES:
            spark.conf.set(setting, TASK_BYTES)
            _original_settings[key] = size
        _active_overrides[key] += 1
    try:
        yield
    finally:
        with _lock:
            _active_overrides[key] -= 1
            if not _active_overrides[key]:
                del _active_overrides[key]
                if key in _original_settings:
                    _restore_setting(spark, setting, _original_settings.pop(key))


def _restore_setting(spark: SparkSession, setting: str, size: str | None) -> None:
    if size is None:
        spark.conf.unset(setting)
    else:
        spark.conf.set(setting, size)
