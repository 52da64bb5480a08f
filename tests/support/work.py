"""Spark job, shuffle and scan metrics for performance assertions."""

from pyspark.sql import SparkSession


def jobs_started(spark: SparkSession) -> int:
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def shuffled_bytes(spark: SparkSession) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def rows_read(spark: SparkSession, first_job_id: int) -> int:
    """Return the number of rows scanned since ``jobs_started`` returned ``first_job_id``."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = filter(
        None, map(tracker.getJobInfo, range(first_job_id, jobs_started(spark)))
    )
    stages = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )
