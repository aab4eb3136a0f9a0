"""Context managers that capture input, shuffle and result size metrics for Spark jobs."""

from collections import Counter
from contextlib import contextmanager


@contextmanager
def traffic(spark):
    """Yield a Counter, populated on exit with the bytes the block's tasks `returned` to the driver and `shuffled`."""
    jvm_context = spark.sparkContext._jsc.sc()
    byte_counts = Counter()

    def run_marker_stage():
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().jobsList(None).head().stageIds().head()

    start_stage_id = run_marker_stage()
    yield byte_counts
    for stage in map(
        jvm_context.statusStore().lastStageAttempt,
        range(start_stage_id + 1, run_marker_stage()),
    ):
        byte_counts.update(
            returned=stage.resultSize(), shuffled=stage.shuffleWriteBytes()
        )


@contextmanager
def row_traffic(spark):
    """Yield a list, populated on exit with counts of rows `read` from files and `shuffled` per stage in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stage_metrics = []
    status_store = jvm_context.statusStore()

    def run_marker_stage():
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return status_store.jobsList(None).head().stageIds().head()

    start_stage_id = run_marker_stage()
    yield stage_metrics
    for stage_id in range(start_stage_id + 1, run_marker_stage()):
        # A stage may be missing: in a long session, Spark evicts skipped stages from the status store first.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = status_store.lastStageAttempt(stage_id)
            stage_metrics.append(
                Counter(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
            )
