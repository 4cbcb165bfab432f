"""Star schema tables, audits and reports against their SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callstar.plans import etl, reports, reports_sql, warehouse, warehouse_sql
from tests.compare import assert_same

AS_OF = dt.datetime(2025, 1, 15, 6, 0, 0)


@pytest.fixture(scope="module")
def built(spark, sf001):
    calls = etl.enriched_calls(spark, sf001)
    return calls, warehouse.build_star(calls, as_of=AS_OF)


@pytest.mark.parametrize(
    "attr, sql, drop",
    [
        ("call_type", warehouse_sql.DIM_CALL_TYPE_SQL, []),
        ("network_type", warehouse_sql.DIM_NETWORK_TYPE_SQL, []),
        ("customer", warehouse_sql.DIM_CUSTOMER_SQL, ["effective_date", "created_date"]),
        ("tower", warehouse_sql.DIM_TOWER_SQL, []),
        ("phone", warehouse_sql.DIM_PHONE_SQL, []),
        ("time", warehouse_sql.DIM_TIME_SQL, []),
        ("date", warehouse_sql.DIM_DATE_SQL, ["created_date"]),
        ("fact", warehouse_sql.FACT_CALL_DETAILS_SQL, []),
    ],
)
def test_tables_match_sql(built, sf001, attr, sql, drop):
    assert_same(getattr(built[1], attr).drop(*drop), sf001, sql)


@pytest.mark.parametrize(
    "report, sql",
    [
        (reports.top_customers, warehouse_sql.TOP_CUSTOMERS_SQL),
        (reports.top_customers_by_month, warehouse_sql.TOP_CUSTOMERS_BY_MONTH_SQL),
        (reports.daily_traffic, warehouse_sql.DAILY_TRAFFIC_SQL),
        (reports.network_monthly_revenue, warehouse_sql.NETWORK_MONTHLY_REVENUE_SQL),
        (reports.hourly_traffic_by_period, warehouse_sql.HOURLY_TRAFFIC_BY_PERIOD_SQL),
        (reports.weekend_usage, warehouse_sql.WEEKEND_USAGE_SQL),
    ],
)
def test_star_reports(built, sf001, report, sql):
    assert_same(report(built[1]), sf001, sql)
    fresh = warehouse.build_star(built[0], as_of=AS_OF)
    assert_same(report(fresh), sf001, sql)


def test_tier_summary(built, sf001):
    assert_same(reports.tier_summary(built[1].customer), sf001, warehouse_sql.TIER_SUMMARY_SQL)


@pytest.mark.parametrize(
    "report, sql",
    [
        (reports.customer_monthly_usage, reports_sql.CUSTOMER_MONTHLY_USAGE_SQL),
        (reports.tower_signal_report, reports_sql.TOWER_SIGNAL_REPORT_SQL),
        (reports.roaming_share, reports_sql.ROAMING_SHARE_SQL),
        (reports.phone_sharing, reports_sql.PHONE_SHARING_SQL),
        (reports.high_value_customers_report, reports_sql.HIGH_VALUE_CUSTOMERS_SQL),
        (reports.calls_of_customer, warehouse_sql.CUSTOMER_CALLS_SQL),
    ],
)
def test_flat_reports(built, sf001, report, sql):
    assert_same(report(built[0]), sf001, sql)


def test_raw_and_landed_checks(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(reports.daily_data_quality_job(spark, d), d, reports_sql.DAILY_DATA_QUALITY_SQL)
        assert_same(reports.raw_call_id_conflicts_job(spark, d), d, reports_sql.RAW_CALL_ID_CONFLICTS_SQL)
        assert_same(reports.landed_key_check_job(spark, d), d, reports_sql.LANDED_KEY_CHECK_SQL)


def test_unmatched_and_outside(spark, sf001):
    assert_same(warehouse.unmatched_towers(spark, sf001), sf001, warehouse_sql.FACT_UNMATCHED_TOWERS_SQL)
    assert_same(warehouse.calls_outside_calendar(spark, sf001), sf001, warehouse_sql.CALLS_OUTSIDE_CALENDAR_SQL)


def test_audits_clean_build(built):
    calls, star = built
    pk = warehouse.primary_key_audit(calls, star)
    assert pk.where(F.col("table_name") != "call_detail_records").count() == 0
    assert warehouse.foreign_key_audit(star).count() == 0
    assert warehouse.check_unique(star.tower, "tower_id").count() == 0


def test_audits_find_planted_violations(spark, built):
    calls, star = built
    dup = star.customer.unionByName(star.customer.limit(1))
    tables = dict(star.tables())
    tables["dim.customer"] = dup
    planted = warehouse.Star.from_tables(tables)
    pk = warehouse.primary_key_audit(calls, planted)
    assert pk.where(F.col("table_name") == "dim.customer").count() == 1
    orphan_fact = star.fact.where(F.col("call_sk") == 1).withColumn("customer_sk", F.col("customer_sk") + 10**9)
    fk = warehouse.check_foreign_keys(orphan_fact.unionByName(star.fact), {"customer_sk": star.customer}).collect()
    assert len(fk) == 1 and fk[0]["key_value"] > 10**9 and fk[0]["fact_rows"] == 1


def test_keys_are_gap_free(built):
    for df, key in [(built[1].fact, "call_sk"), (built[1].customer, "customer_sk"), (built[1].phone, "phone_sk")]:
        row = df.agg(F.min(key), F.max(key), F.count("*"), F.count_distinct(key)).first()
        assert row[0] == 1 and row[1] == row[2] == row[3]


def test_fact_layout_round_trip(spark, built, tmp_out):
    fact = built[1].fact
    path = f"{tmp_out}/fact"
    warehouse.write_fact_layout(fact, path)
    back = warehouse.read_fact_layout(spark, path)
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0
    plan = back.where(F.col("date_sk") == 20240401)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "date_sk" in plan
