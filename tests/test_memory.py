"""Plans that keep the memory of a task small, whatever the size of the table."""

from tidybill import session
from tidybill.plans import jobs


def _plan(df):
    """The operators of the plan from the result down to the inputs."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_lines_are_dealt_out_before_copies_are_dropped(spark, tiny_dir):
    steps = _plan(jobs.normalise_null_tokens(spark, tiny_dir))
    exchange = next(i for i, step in enumerate(steps) if "Exchange" in step)
    assert not any("Aggregate" in step for step in steps[exchange:])


def test_a_task_holds_one_sketch_of_resources_at_a_time(spark, tiny_dir):
    steps = _plan(jobs.approx_daily_resources(spark, tiny_dir))
    sketches = [step for step in steps if "approx_count_distinct" in step and "Aggregate" in step]
    assert sketches and all("SortAggregate" in step for step in sketches)


def test_tasks_that_sort_whole_rows_read_less(spark, tiny_dir):
    before = spark.conf.get(session.TASK_BYTES)
    try:
        for given, used in (("128MB", session.SORTED_BYTES), ("1MB", 1 << 20)):
            spark.conf.set(session.TASK_BYTES, given)
            jobs.clean_table(spark, tiny_dir)
            assert spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() == used
    finally:
        spark.conf.set(session.TASK_BYTES, before)
