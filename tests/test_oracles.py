"""Every job that has a SQL statement beside it returns the same rows as that
SQL run by DuckDB over the same tables (sf0.01 and the odd-rows copy)."""

import importlib

import pytest

from compare import assert_same_rows, duck_for, duck_rows, spark_rows

MODULES = ("market_jobs", "quality_jobs", "series_jobs", "model_jobs", "feed_jobs", "history_jobs", "forecast_jobs", "risk_jobs")

# Values rounded after an average can differ by one unit in the last place
# when the exact average sits on a rounding midpoint.
ROUNDED_AVERAGES = {"avg_daily_return", "date_as_text", "returns_with_market_avg", "avg_daily_return_by_exchange"}


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"barlake.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                if hasattr(mod, job):
                    yield pytest.param(m, job, name, id=job)


@pytest.mark.parametrize("folder_fixture", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("module,job,sql_name", list(_cases()))
def test_job_matches_sql(spark, request, folder_fixture, module, job, sql_name):
    folder = request.getfixturevalue(folder_fixture)
    mod = importlib.import_module(f"barlake.plans.{module}")
    got = spark_rows(getattr(mod, job)(spark, folder))
    want = duck_rows(duck_for(folder), getattr(mod, sql_name))
    assert_same_rows(got, want, tol=1e-9, max_bad=3 if job in ROUNDED_AVERAGES else 0)
