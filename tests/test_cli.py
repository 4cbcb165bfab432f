"""The command-line runner, the scale settings helper and lookups over stored tables."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from callstar import cli
from callstar.plans import etl, reports
from callstar.session import scale_settings


def test_list_and_run(spark, sf0001, tmp_out):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert cli.main(["list"]) == 0
    assert "warehouse-build" in out.getvalue().split()
    target = os.path.join(tmp_out, "columns")
    assert cli.main(["run", "profile-columns", "--tables", sf0001, "--out", target]) == 0
    assert spark.read.parquet(target).count() == 13


def test_scale_settings():
    conf = scale_settings(executor_cores_total=4000, input_bytes=100 * 1024**4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (200 * 1024**2)
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(scale_settings(8, 10)["spark.sql.shuffle.partitions"]) == 24


def test_customer_lookup_pushes_down_on_stored_table(spark, sf0001, tmp_out):
    path = os.path.join(tmp_out, "landed")
    etl.enriched_calls(spark, sf0001).write.parquet(path)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        reports.calls_of_customer(spark.read.parquet(path), "CU00000042").explain("formatted")
    text = out.getvalue()
    assert "EqualTo(customer_id,CU00000042)" in text
    assert "GreaterThanOrEqual(call_timestamp" in text and "LessThanOrEqual(call_timestamp" in text
