"""Helpers for running large-table code paths on small inputs and collecting job metrics."""

import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from cartwright.operators import joins, pairs, running


@contextmanager
def huge_data_paths(spark: SparkSession):
    """Lower size thresholds to force salted joins, split groups and chunked or isolated baskets."""
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(joins, "ROWS_PER_SALT", 5)
            patch.setattr(pairs, "ITEMS_PER_CHUNK", 3)
            patch.setattr(pairs, "GIANT_BASKET_ITEMS", 4)
            patch.setattr(running, "ROWS_PER_BLOCK", 3)
            patch.setattr(running, "CUTS_PER_PARTITION", 16)
            patch.setattr(running, "SAMPLES_PER_CUT", 1)
            yield
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", original_threshold)


@contextmanager
def measured_work(spark: SparkSession):
    """Yield a dict populated on exit with `read_rows` and `shuffled_bytes` for the block's jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = {}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    stages = list(map(store.lastStageAttempt, stage_ids))
    metrics["read_rows"] = sum(stage.inputRecords() for stage in stages)
    metrics["shuffled_bytes"] = sum(stage.shuffleWriteBytes() for stage in stages)
