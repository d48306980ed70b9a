"""Helpers for collecting Spark stage metrics for an action."""

from uuid import uuid4


def count_tasks_per_stage(spark, action) -> list[int]:
    """Return the number of tasks in each stage that ``action`` runs, excluding skipped stages whose output is reused."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "Counted stages")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = sorted(
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return [
        info.numTasks
        for info in map(tracker.getStageInfo, stage_ids)
        if info and info.numCompletedTasks
    ]


def count_shuffled_rows(spark, action) -> int:
    """Return the total number of shuffle records written by the stages of ``action``."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "Counted rows")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )
