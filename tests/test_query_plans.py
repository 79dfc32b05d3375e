"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from wickline.jobs import JOBS

# These jobs build a single lazy plan, so explaining the result shows all of their work.
LAZY_JOBS = """
    account_balances activity_feed artifact_inventory candle_pages chart_series clean_candles daily_notional
    decode_klines distinct_candles_approx drift_approx drift_summary file_edges forecast_all_series forecast_context
    fx_convert_quotes hourly_to_daily_bars latency_p95 layer_summary ledger_forecast_errors mean_latency
    metric_samples momentum_backtest normalize_fills normalize_tickers point_in_time_features price_board
    price_orders price_quantiles_approx quality_expectations quote_failover recent_predictions recent_trades
    request_rates resolve_file_names rolling_confidence series_inventory series_readiness service_request_rate
    service_summary sql_views summary_checks summary_texts sync_cursors ticks_to_bars top_handlers training_plan
    training_windows user_stats validate_forecast_requests validate_orders
""".split()


@pytest.fixture
def plan_of(spark, small, capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "2000")

    def explain(job_name: str) -> str:
        JOBS[job_name](spark, small).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_python_udf_cartesian_product_or_forced_broadcast(
    plan_of, setting, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(name)
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|Broadcast", plan)
    # Only partial aggregates may be shuffled to a single partition.
    assert all(
        "partial_" in line
        for line in re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    )


@pytest.mark.parametrize(
    "name", ["rolling_confidence", "fx_convert_quotes", "request_rates"]
)
def test_windows_are_partitioned_by_slice_or_block(plan_of, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_of(name)
    )
    assert windows and all(re.search("_slice|_block", window) for window in windows)


@pytest.mark.parametrize(
    "name", ["recent_trades", "forecast_context", "forecast_all_series", "file_edges"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("momentum_backtest", "raw_candles", 1),
        ("request_rates", "metric_scrapes", 1),
        # One scan for the orders' time range and one for earlier quotes.
        ("price_orders", "quotes", 2),
        ("point_in_time_features", "stored_candles", 1),
        ("drift_summary", "stored_candles", 2),
    ],
)
def test_two_pass_operators_reuse_table_scan(plan_of, setting, name, table, scans):
    setting("spark.sql.adaptive.enabled", "false")
    assert plan_of(name).count(f"{table}.parquet") == scans


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("rolling_confidence")
    assert (
        "EqualTo(layer,archive)" in plan
        and "GreaterThanOrEqual(close" in plan
        and "open" not in plan
    )


def test_feature_ttl_bounds_are_pushed_down(plan_of):
    plan = plan_of("point_in_time_features")
    assert "GreaterThanOrEqual(date_utc" in plan and "LessThanOrEqual(date_utc" in plan


def test_pages_are_flattened_with_one_parse_and_no_shuffle(plan_of):
    plan = plan_of("candle_pages")
    assert (
        "Exchange" not in plan
        and sum("parseJson" in line for line in plan.splitlines()) == 1
    )


def test_handlers_are_ranked_with_one_shuffle(plan_of):
    assert plan_of("top_handlers").count("Exchange") == 1
