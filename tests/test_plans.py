"""Physical plan shape of the flagship: native expressions, one window, broadcast calendar."""

from ratemart import jobs
from ratemart.plans import staging
from ratemart.sources.tables import landing_log


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, small):
    plan = _plan(jobs.fx_metrics_star(spark, small))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_latest_record_combines_before_shuffle(spark, small):
    plan = _plan(staging.staging_star(landing_log(spark, small)))
    assert "WindowGroupLimit" in plan
