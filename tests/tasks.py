"""Helper for measuring the number of tasks in Spark stages."""

from pyspark import TaskContext


def measure_max_stage_tasks(spark, action):
    """Run ``action`` and return the maximum task count among the stages it triggered."""
    sc = spark.sparkContext

    def probe_stage_id():
        return sc.parallelize([0], 1).map(lambda _: TaskContext.get().stageId()).first()

    start_stage_id = probe_stage_id()
    action()
    stages = map(
        sc.statusTracker().getStageInfo, range(start_stage_id + 1, probe_stage_id())
    )
    return max(stage.numTasks for stage in stages if stage)
