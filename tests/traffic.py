"""Collect shuffle and output metrics for the Spark jobs run inside a with block."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter that is populated with shuffled_rows, shuffled_bytes and written_rows when the block exits."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    for stage_id in {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage in tracker.getJobInfo(job_id).stageIds
    }:
        # In long sessions the status store evicts skipped stages first. They wrote no data, so are safe to ignore.
        with suppress(Py4JJavaError):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled_rows=stage.shuffleWriteRecords(),
                shuffled_bytes=stage.shuffleWriteBytes(),
                written_rows=stage.outputRecords(),
            )
