"""Collect Spark task metrics for the jobs run by a block of code."""

from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4

from py4j.protocol import Py4JJavaError


@contextmanager
def measured(spark):
    """Yield an object populated on exit with ``stages`` (stage metrics) and ``shuffled`` (shuffle records written)."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    job_metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield job_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    job_metrics.stages = [
        metrics
        for stage_id in stage_ids
        if (metrics := _get_stage_metrics(status_store, stage_id))
    ]
    job_metrics.shuffled = sum(
        stage.shuffleWriteRecords() for stage in job_metrics.stages
    )


def _get_stage_metrics(status_store, stage_id):
    try:
        return status_store.lastStageAttempt(stage_id)
    except Py4JJavaError as error:
        # Long-running sessions evict skipped stages first. Those did no work, so they can be ignored.
        if "No stage with id" not in str(error):
            raise
        return None
