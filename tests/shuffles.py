"""Collect Spark shuffle write metrics."""

import uuid
from collections import Counter
from contextlib import contextmanager


@contextmanager
def shuffled(spark):
    """Yield a counter that is populated on exit with the ``rows`` and ``bytes`` shuffled inside the block."""
    sc, metrics = spark.sparkContext, Counter()
    tracker = sc.statusTracker()

    def run_marker_job() -> int:
        sc.setJobGroup(group_id := uuid.uuid4().hex, "")
        spark.range(0, 1, 1, 1).collect()
        sc._jsc.clearJobGroup()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return max(tracker.getJobIdsForGroup(group_id))

    first_job_id = run_marker_job()
    yield metrics
    jobs = map(tracker.getJobInfo, range(first_job_id, run_marker_job()))
    for stage_id in {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }:
        attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows=attempt.shuffleWriteRecords(), bytes=attempt.shuffleWriteBytes()
        )
