"""Retrying a task that fails partway through writing a scratch table must not change the result."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest.mock import patch

from pyspark.sql import functions as F
from pyspark.sql.functions import expr

import corpus_pipeline
from rxreach import scratch
from rxreach.scratch import measured_write, stage
from rxreach.session import build_session

# A task's thread name includes the task number and its zero-based attempt number.
IS_FIRST_ATTEMPT = (
    "reflect('java.lang.Thread', 'currentThread') RLIKE 'task [0-9]+[.]0 in stage'"
)
ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() % {2**33}"


def write_on_second_attempt(frame, write, **totals):
    fail_first_attempt = expr(
        f"assert_true(NOT ({ROW_INDEX_IN_PARTITION} = 2 AND {IS_FIRST_ATTEMPT})) IS NULL"
    )
    return measured_write(
        frame, lambda df: write(df.where(fail_first_attempt)), **totals
    )


def collect_pipeline_rows(spark, corpus_dir):
    return sorted(map(tuple, corpus_pipeline.run(spark, corpus_dir).collect()))


def run_with_failing_tasks(corpus_dir):
    """Run the pipeline with injected task failures. Needs its own process, as retries are set per application."""
    spark = build_session(
        "local[3, 2]",
        {"spark.sql.shuffle.partitions": "5", "spark.ui.showConsoleProgress": "false"},
    )
    spark.sparkContext.setLogLevel("OFF")
    with patch.object(scratch, "measured_write", write_on_second_attempt):
        staged = stage(spark.range(100), total=F.sum("id"))
        rows = collect_pipeline_rows(spark, corpus_dir)
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup()
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    failed_task_count = sum(
        info.numFailedTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )
    return (
        (staged.rows, staged.frame.count(), staged.totals["total"]),
        rows,
        failed_task_count,
    )


def test_task_retries_do_not_change_totals_or_output(spark, corpus_dir):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        future = pool.submit(run_with_failing_tasks, corpus_dir)
        expected = collect_pipeline_rows(spark, corpus_dir)
        totals, rows, failed_task_count = future.result()
    assert failed_task_count > 10
    assert totals == (100, 100, 4950)
    assert expected and rows == expected
