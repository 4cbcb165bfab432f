"""The teams' stored reports against SQL, over fresh and stored stars."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callstar.plans import dashboards, dashboards_sql, reports, warehouse
from callstar.session import scratch_path
from tests.compare import assert_same

JOBS = [
    (dashboards.finance_dashboard_job, dashboards_sql.FINANCE_DASHBOARD_SQL),
    (dashboards.customer_service_dashboard_job, dashboards_sql.CUSTOMER_SERVICE_DASHBOARD_SQL),
    (dashboards.network_operations_job, dashboards_sql.NETWORK_OPERATIONS_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS)
def test_jobs_match_sql(spark, sf001, odd_dir, job, sql):
    for tables in (odd_dir, sf001):  # a second run replaces the stored rows
        assert_same(job(spark, tables), tables, sql)


def test_stored_star_gives_the_same_reports(spark, sf0001):
    fresh = warehouse.star_from_tables(spark, sf0001, fold_towers=True)[1]
    paths = warehouse.write_star(spark, fresh, scratch_path(spark, "star"))
    stored = warehouse.Star.from_tables({name: spark.read.parquet(path) for name, path in paths.items()})
    fresh = warehouse.star_from_tables(spark, sf0001, fold_towers=True)[1]
    for report in (dashboards.finance_dashboard, dashboards.customer_service_dashboard, dashboards.network_operations_report):
        assert sorted(map(str, report(stored).collect())) == sorted(map(str, report(fresh).collect()))
    assert dashboards.network_operations_report(stored).agg(F.sum("calls")).first()[0] == stored.fact.count()


def test_month_filter_comes_before_any_join(spark, sf0001):
    plan = reports.top_customers_job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1  # the calendar
    assert plan.rindex("month(") > plan.index("Join") and "month(" in plan[plan.rindex("Aggregate"):]
