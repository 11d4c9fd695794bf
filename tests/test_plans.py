"""Physical plan shape: pruned scans, top-k without a full sort, no Python in the core jobs."""

import pytest

from tradewind.plans import logs, stocks, stores


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [logs.top_client_ips, logs.top_uri_stems_by_bytes, logs.referer_host_top,
                                 stocks.stock_sql_top_volume, stores.items_rollup_top_volume])
def test_top_k_uses_take_ordered(spark, small, job):
    plan = _plan(job(spark, small))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [logs.top_client_ips, logs.client_sessions, logs.edge_latency_percentiles,
                                 logs.log_file_audit, stocks.stock_typed_lenient, stocks.venue_volume_share,
                                 stores.rollup_three_sources, stores.items_key_integrity])
def test_core_jobs_stay_in_the_jvm(spark, small, job):
    plan = _plan(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_log_reports_read_only_the_line_text(spark, small):
    plan = _plan(logs.client_ip_request_counts(spark, small))
    assert "ReadSchema: struct<value:string>" in plan


def test_rollup_prunes_columns(spark, small):
    plan = _plan(stocks.rollup(spark.read.parquet(f"{small}/stock_days.parquet")))
    assert "struct<stock_symbol:string,date:string,stock_price_open:string,stock_volume:string>" in plan


@pytest.mark.parametrize("job", [stocks.venue_volume_share, logs.burst_clients])
def test_rows_are_summed_before_the_first_shuffle(spark, small, job):
    plan = _plan(job(spark, small))
    lowest = plan[: plan.rindex("FileScan")].rindex("Exchange hashpartitioning")
    assert "partial_" in plan[lowest:]


def test_items_are_decoded_without_a_shuffle(spark, small):
    assert "Exchange" not in _plan(stores.items_decode(spark, small))
