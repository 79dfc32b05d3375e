"""Registry of jobs that can be run by name."""

from wickline.plans import cycles
from wickline.plans.access import database, views
from wickline.plans.accounts import profiles, request_log, sign_ups
from wickline.plans.candles import (
    archive,
    backfill,
    bars,
    cleaning,
    history,
    importing,
    merging,
    refetching,
    serving,
)
from wickline.plans.forecasting import (
    backtests,
    current,
    learned,
    outcomes,
    requests,
    summaries,
)
from wickline.plans.market import exchange, quotes
from wickline.plans.monitoring import (
    detection,
    drift,
    features,
    inventory,
    quality,
    reports,
    retention,
)
from wickline.plans.telemetry import rates, snapshots
from wickline.plans.trading import limits, orders
from wickline.plans.training import (
    archive_models,
    baseline,
    datasets,
    file_models,
    refresh,
)
from wickline.streaming import candles as candle_streams
from wickline.streaming import forecasts as forecast_streams
from wickline.streaming import orders as order_streams
from wickline.streaming import prices as price_streams
from wickline.streaming import requests as request_streams
from wickline.streaming import traffic as traffic_streams

_ENTRY_POINTS = (
    database.database_round_trip,
    views.sql_views,
    profiles.user_stats,
    profiles.recent_predictions,
    profiles.activity_feed,
    profiles.profile_export,
    sign_ups.register_users,
    sign_ups.upsert_google_users,
    request_log.apply_account_requests,
    archive.archive_live_candles,
    archive.filter_archive_in_place,
    archive.csv_series_overwrite,
    backfill.backfill_history,
    refetching.refetch_archive,
    bars.ticks_to_bars,
    bars.hourly_to_daily_bars,
    cleaning.clean_candles,
    cleaning.candle_rejects,
    cleaning.refresh_clean_layer,
    history.candle_pages,
    history.rebuild_hourly_history,
    history.append_daily_history,
    importing.import_files,
    merging.resolve_file_names,
    merging.merge_coin_files,
    merging.merge_by_calendar_date,
    serving.upsert_candles,
    serving.sync_cursors,
    serving.sync_candles,
    serving.catch_up_sync,
    backtests.rolling_confidence,
    backtests.momentum_backtest,
    current.forecast_context,
    current.forecast_all_series,
    learned.forecast_with_models,
    learned.live_model_forecast,
    learned.kline_model_forecast,
    learned.multi_horizon_forecast,
    outcomes.ledger_forecast_errors,
    outcomes.grade_predictions,
    requests.validate_forecast_requests,
    requests.serve_forecast_requests,
    requests.answer_requests_with_models,
    requests.chart_series,
    summaries.summary_texts,
    summaries.summary_checks,
    exchange.decode_klines,
    exchange.account_balances,
    exchange.normalize_tickers,
    exchange.price_board,
    quotes.fx_convert_quotes,
    quotes.quote_failover,
    detection.detect_series_columns,
    drift.drift_report,
    drift.drift_summary,
    drift.drift_approx,
    features.feature_source,
    features.materialize_features,
    features.point_in_time_features,
    inventory.layer_summary,
    inventory.artifact_inventory,
    inventory.series_inventory,
    inventory.dataset_inventory,
    inventory.file_edges,
    inventory.price_quantiles_approx,
    inventory.distinct_candles_approx,
    quality.quality_expectations,
    quality.quality_gate,
    quality.series_readiness,
    reports.run_reports,
    reports.run_report_stages,
    retention.retention_audit,
    rates.request_rates,
    rates.service_request_rate,
    rates.mean_latency,
    rates.latency_p95,
    snapshots.metric_samples,
    snapshots.service_summary,
    snapshots.top_handlers,
    limits.daily_notional,
    limits.recent_trades,
    limits.order_limits,
    limits.execute_exchange_orders,
    orders.validate_orders,
    orders.price_orders,
    orders.book_paper_orders,
    orders.normalize_fills,
    archive_models.train_models,
    archive_models.holdout_predictions,
    archive_models.resume_training,
    archive_models.retrain_drifted_series,
    baseline.momentum_run_metrics,
    baseline.model_vs_momentum,
    datasets.training_plan,
    datasets.minmax_scale,
    datasets.training_windows,
    file_models.train_detected_files,
    refresh.sync_clean_train,
    cycles.sync_and_forecast,
    cycles.archive_and_retrain,
    cycles.book_and_report_users,
    cycles.clean_and_check,
    candle_streams.stream_candle_sync,
    candle_streams.stream_hourly_bars,
    forecast_streams.stream_forecast,
    forecast_streams.stream_retraining,
    price_streams.stream_price_board,
    order_streams.stream_order_limits,
    request_streams.stream_last_logins,
    traffic_streams.stream_request_rate,
)

JOBS = {job.__name__: job for job in _ENTRY_POINTS}

# Jobs that fail if any row fails, mapped to (pass/fail column, SQL expression that identifies the row).
GATES = {
    "quality_gate": ("success", "path"),
    "clean_and_check": ("success", "concat_ws('/', timeframe, symbol)"),
    "retention_audit": ("present", "path"),
    "summary_checks": ("passed", "response_id"),
    "run_reports": ("passed", "stage"),
    "run_report_stages": ("passed", "stage"),
}
