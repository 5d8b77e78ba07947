"""Physical plans: filters reach the scans, native queries run no Python, top-k is partial."""

import contextlib
import io

import pytest

from tidemark.plans import devices, payments, registry, ticks, transactions


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_price_filter_reaches_the_order_scan(spark, small):
    text = plan_text(payments.payment_order_join(spark, small))
    assert "LessThan(total_price,1000.0)" in text


def test_series_filters_reach_the_readings_scan(spark, small):
    text = plan_text(devices.range_scan(spark, small))
    assert "EqualTo(device,root.site00.gw000000)" in text and "GreaterThanOrEqual(time" in text


def test_payment_scan_reads_only_needed_columns(spark, small):
    text = plan_text(payments.province_revenue_backfill(spark, small))
    assert "ReadSchema: struct<partition:int,offset:bigint,value:string>" in text


@pytest.mark.parametrize("query", [payments.province_revenue_backfill, payments.payment_order_join,
                                   devices.merge_points, devices.last_point, devices.regular_grid_fill,
                                   ticks.running_sum_by_key, registry.relational_division,
                                   transactions.transaction_window_totals])
def test_native_queries_run_no_python(spark, small, query):
    text = plan_text(query(spark, small))
    for node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_sampling_limits_ranks_before_the_shuffle(spark, small):
    assert "WindowGroupLimit" in plan_text(devices.sample_points(spark, small))
