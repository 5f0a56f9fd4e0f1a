"""Collect input metrics from Spark tasks."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of rows its stages read from files, including in streaming queries."""
    jvm_sc = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_sc.dagScheduler().nextStageId()
    action()
    stage_ids = range(first_stage_id, jvm_sc.dagScheduler().nextStageId())
    jvm_sc.listenerBus().waitUntilEmpty()
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
