"""Physical-plan checks: column pruning and filter pushdown reach the scan,
no Python runs in the batch jobs, and aggregations combine map-side."""

from barlake.plans import feed_jobs, market_jobs, quality_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_reaches_scan(spark, sf_small):
    plan = _plan(market_jobs.avg_daily_return(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<date:string,open:double,close:double>" in scan


def test_ticker_filter_is_pushed(spark, sf_small):
    plan = _plan(quality_jobs.bars_for_ticker(spark, sf_small, "ZVQ"))
    assert "EqualTo(ticker,ZVQ)" in plan


def test_aggregations_are_partial(spark, sf_small):
    for df in (market_jobs.avg_traded_value(spark, sf_small), feed_jobs.bars_from_trades(spark, sf_small)):
        plan = _plan(df)
        assert "partial_" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
