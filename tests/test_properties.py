"""Results do not depend on how Spark partitions the work."""

from __future__ import annotations

import pytest

from callstar.plans import etl, warehouse


@pytest.fixture
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_partitioning_does_not_change_results(spark, sf0001, partitions):
    results = []
    for n in (2, 13):
        partitions(n)
        calls = etl.enriched_calls(spark, sf0001)
        star = warehouse.build_star(calls)
        results.append((calls.collect(), star.fact.collect(), star.customer.drop("created_date").collect()))
    for a, b in zip(*results):
        assert sorted(a, key=repr) == sorted(b, key=repr)
