"""Check the results and physical plans of the corpus jobs with broadcast joins disabled."""

import re
from concurrent.futures import ThreadPoolExecutor
from threading import local

import pytest

from wickline.llm.__main__ import JOBS
from wickline.operators.lookup import Lookup

JVM_ONLY_JOBS = [
    "benchmark_overlap",
    "chat_windows",
    "personal_data_spans",
    "quality_verdicts",
    "secret_spans",
]


@pytest.fixture(scope="module")
def runs(spark, small):
    """Collect each job's rows and per-step physical plans, with default settings and with broadcasts disabled."""
    df_class = type(spark.range(0))
    thread_state = local()
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def capture_plan(df):
        thread_state.plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    def run_job(name):
        thread_state.plans = []
        return sorted(
            map(repr, capture_plan(JOBS[name](spark, small)).collect())
        ), "\n".join(thread_state.plans)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(df_class, "checkpoint", lambda df: checkpoint(capture_plan(df)))
        patch.setattr(df_class, "write", property(lambda df: write(capture_plan(df))))
        baseline = dict(zip(JOBS, pool.map(run_job, JOBS)))
        patch.setattr(Lookup.__init__, "__defaults__", (-1,))
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            return baseline, dict(zip(JOBS, pool.map(run_job, JOBS)))
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", JOBS)
def test_results_match_baseline_without_broadcast_or_cartesian_joins(runs, name):
    (baseline_rows, _), (rows, plans) = (run[name] for run in runs)
    assert rows == baseline_rows and not re.search("Broadcast|Cartesian", plans)
    assert bool(re.search("Python|Arrow|Pandas", plans)) == (name not in JVM_ONLY_JOBS)
