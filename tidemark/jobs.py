"""Registry of runnable jobs: name -> function of (spark, base_dir) returning a DataFrame.

``base_dir`` is the folder holding the raw Parquet tables (``<name>.parquet``).
Used by the command line (``python -m tidemark``) and by the test suite.
"""

from __future__ import annotations

from .plans import feed, indicators, logs, market, metrics, news, retail, sales, schemas, star, tables
from .streaming import batch_log
from .streaming import bronze as bronze_streams
from .streaming import market as market_streams
from .streaming import retail as retail_streams

JOBS = {
    # retail bronze and silver
    "bronze_dead_letters": retail.bronze_dead_letters_job,
    "events_by_source_day": retail.events_by_source_day_job,
    "dim_customer_profile": retail.dim_customer_profile_job,
    "dim_product_catalog": retail.dim_product_catalog_job,
    "dim_supplier": retail.dim_supplier_job,
    "dim_warehouse": retail.dim_warehouse_job,
    "product_catalog_as_of": retail.product_catalog_as_of_job,
    "retail_event_quarantine": retail.retail_event_quarantine_job,
    "fact_order_service": retail.fact_order_service_job,
    "fact_inventory_position": retail.fact_inventory_position_job,
    "fact_customer_engagement": retail.fact_customer_engagement_job,
    "customer_segment_analysis": retail.customer_segment_analysis_job,
    "monthly_order_trends": retail.monthly_order_trends_job,
    "top_customers": retail.top_customers_job,
    "warehouse_stock_current": retail.warehouse_stock_current_job,
    "dim_date": retail.dim_date_job,
    "order_payment_gap": retail.order_payment_gap_job,
    "retail_sales_daily": sales.retail_sales_daily_job,
    "product_conversion": sales.product_conversion_job,
    "payload_schema_check": schemas.payload_schema_check_job,
    "segment_value_update": retail.segment_value_update_job,
    # market
    "bars_clean_backfill": tables.bars_clean_backfill_job,
    "bars_incremental_append": tables.bars_incremental_append_job,
    "candles_resample": tables.candles_resample_job,
    "daily_bar_gaps": market.daily_bar_gaps_job,
    "feed_trades_normalise": feed.feed_trades_normalise_job,
    "feed_quotes_normalise": feed.feed_quotes_normalise_job,
    "market_index_daily": feed.market_index_daily_job,
    "expected_price_latest": feed.expected_price_latest_job,
    "minute_bar_dedup_rebuild": tables.minute_bar_dedup_rebuild_job,
    "bar_table_compaction": market.bar_table_compaction_job,
    "compaction_reconcile": market.compaction_reconcile_job,
    "stale_trade_report": market.stale_trade_report_job,
    "table_file_stats": market.table_file_stats_job,
    "trades_to_minute_candles": market.trades_to_minute_candles_job,
    "gold_daily_summary": tables.gold_daily_summary_job,
    "gold_incremental_refresh": tables.gold_incremental_refresh_job,
    "daily_summary_lookup": market.daily_summary_lookup_job,
    "top_movers": market.top_movers_job,
    "sector_summary": market.sector_summary_job,
    "market_breadth": market.market_breadth_job,
    "market_summary": market.market_summary_job,
    "losers_by_abs_move": market.losers_by_abs_move_job,
    "candle_history_page": market.candle_history_page_job,
    "candle_history_gap_fill": market.candle_history_gap_fill_job,
    "live_bar_merge": market.live_bar_merge_job,
    "finalised_bars": market.finalised_bars_job,
    "daily_snapshot": market.daily_snapshot_job,
    "intraday_daily_roll": market.intraday_daily_roll_job,
    "daily_board": market.daily_board_job,
    "realtime_board": market.realtime_board_job,
    "symbol_summary": market.symbol_summary_job,
    "price_board": market.price_board_job,
    "sector_live": market.sector_live_job,
    "quote_latest": market.quote_latest_job,
    "quote_book_metrics": market.quote_book_metrics_job,
    "quote_changes_only": market.quote_changes_only_job,
    "symbol_list": market.symbol_list_job,
    "universe_filter": market.universe_filter_job,
    "intraday_sparkline": market.intraday_sparkline_job,
    # indicators
    "ind_sma": indicators.ind_sma_job,
    "ind_ema": indicators.ind_ema_job,
    "ind_wma": indicators.ind_wma_job,
    "ind_dema": indicators.ind_dema_job,
    "ind_tema": indicators.ind_tema_job,
    "ind_vwap": indicators.ind_vwap_job,
    "ind_bollinger": indicators.ind_bollinger_job,
    "ind_envelope": indicators.ind_envelope_job,
    "ind_parabolic_sar": indicators.ind_parabolic_sar_job,
    "ind_ichimoku": indicators.ind_ichimoku_job,
    "ind_rsi": indicators.ind_rsi_job,
    "ind_macd": indicators.ind_macd_job,
    "ind_stochastic": indicators.ind_stochastic_job,
    "ind_cci": indicators.ind_cci_job,
    "ind_williams_r": indicators.ind_williams_r_job,
    "ind_mfi": indicators.ind_mfi_job,
    "ind_adx": indicators.ind_adx_job,
    "ind_obv": indicators.ind_obv_job,
    "ind_atr": indicators.ind_atr_job,
    "ind_roc": indicators.ind_roc_job,
    "ind_cmf": indicators.ind_cmf_job,
    "indicator_lines": indicators.indicator_lines_job,
    # logs
    "log_events": logs.log_events_job,
    "log_parse_access": logs.log_parse_access_job,
    "log_parse_producer": logs.log_parse_producer_job,
    "log_parse_platform": logs.log_parse_platform_job,
    "log_multiline_join": logs.log_multiline_join_job,
    "log_error_search": logs.log_error_search_job,
    "log_retention_tier": logs.log_retention_tier_job,
    "request_metrics_from_logs": logs.request_metrics_from_logs_job,
    # metrics
    "counter_rate": metrics.counter_rate_job,
    "error_ratio": metrics.error_ratio_job,
    "latency_quantiles": metrics.latency_quantiles_job,
    "availability": metrics.availability_job,
    "lag_by_topic": metrics.lag_by_topic_job,
    "topk_lag_series": metrics.topk_lag_series_job,
    "threshold_alerts": metrics.threshold_alerts_job,
    "memory_pressure": metrics.memory_pressure_job,
    # news
    "news_ingest": news.news_ingest_job,
    "news_feed": news.news_feed_job,
    "news_trim_per_source": news.news_trim_per_source_job,
    # streams
    "bronze_ingest_retail": bronze_streams.bronze_ingest_retail_job,
    "bronze_stream_fleet": bronze_streams.bronze_stream_fleet_job,
    "stream_trade_candles": market_streams.stream_trade_candles_job,
    "stream_latest_tick": market_streams.stream_latest_tick_job,
    "stream_trade_dedup": market_streams.stream_trade_dedup_job,
    "stream_monotonic_bars": market_streams.stream_monotonic_bars_job,
    "customer_current_upsert": retail_streams.customer_current_upsert_job,
    "stream_batch_log": batch_log.stream_batch_log_job,
    # silver build and table maintenance
    "silver_star_build": star.silver_star_build_job,
    "key_uniqueness_report": star.key_uniqueness_report_job,
    "table_time_travel": tables.table_time_travel_job,
}
