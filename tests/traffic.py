"""Collect Spark I/O metrics for the jobs triggered by a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield ``bytes_collected``, ``rows_shuffled`` and ``rows_written`` totals, set on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        totals.update(
            bytes_collected=stage.resultSize(),
            rows_shuffled=stage.shuffleWriteRecords(),
            rows_written=stage.outputRecords(),
        )
