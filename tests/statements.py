"""All queries, mapped to their reference SQL where an exact equivalent exists."""

from sensorlake.crosscheck import build_query_sql
from sensorlake.plans import full_run
from sensorlake.plans.alerts import queries as alerts
from sensorlake.plans.bronze import queries as bronze
from sensorlake.plans.dashboard import queries as dashboard
from sensorlake.plans.estimates import queries as estimates
from sensorlake.plans.fleet import queries as fleet
from sensorlake.plans.gold import queries as gold
from sensorlake.plans.maintenance import queries as maintenance
from sensorlake.plans.models import queries as models
from sensorlake.plans.quality import queries as quality
from sensorlake.plans.registry import queries as registry
from sensorlake.plans.silver import queries as silver
from sensorlake.plans.sites import queries as sites
from sensorlake.streaming import queries as streaming

REFERENCE_SQL = {
    bronze.bronze_landing: build_query_sql("plans.bronze", "landed_files"),
    bronze.csv_read_events: build_query_sql("plans.bronze", "readable_events"),
    bronze.csv_read_devices: build_query_sql("plans.bronze", "readable_devices"),
    bronze.csv_read_sites: build_query_sql("plans.bronze", "readable_sites"),
    bronze.csv_quarantine: build_query_sql("plans.bronze", "unreadable_lines"),
    bronze.csv_header_drift: build_query_sql("plans.bronze", "header_drift"),
    bronze.csv_export_events: build_query_sql("plans.bronze", "exported_events"),
    bronze.bronze_append_delivery: build_query_sql(
        "plans.bronze", "appended_rows_by_site"
    ),
    silver.silver_sites: build_query_sql("plans.silver", "clean_sites"),
    silver.silver_devices: build_query_sql("plans.silver", "clean_devices"),
    silver.silver_events: build_query_sql("plans.silver", "clean_events"),
    silver.silver_build: build_query_sql("plans.silver", "load_counters"),
    silver.csv_to_silver: build_query_sql(
        "plans.silver", "clean_events", source="delivery"
    ),
    silver.site_battery_medians: build_query_sql("plans.silver", "battery_fill_values"),
    gold.gold_site_hourly_health: build_query_sql("plans.gold", "site_hourly_health"),
    gold.gold_device_alert_summary: build_query_sql(
        "plans.gold", "device_alert_summary"
    ),
    gold.gold_site_daily_kpis: build_query_sql("plans.gold", "site_daily_kpis"),
    gold.gold_abnormal_activity: build_query_sql("plans.gold", "abnormal_activity"),
    gold.gold_catalog_publish: build_query_sql("plans.gold", "catalog_inventory"),
    gold.gold_previews: build_query_sql("plans.gold", "first_view_rows"),
    gold.bi_extract: build_query_sql("plans.gold", "extract_visuals"),
    dashboard.dashboard_refresh: build_query_sql("plans.dashboard", "chart_series"),
    dashboard.dashboard_kpi_cards: build_query_sql("plans.dashboard", "kpi_cards"),
    dashboard.dashboard_top_devices: build_query_sql("plans.dashboard", "top_devices"),
    dashboard.dashboard_daily_trend: build_query_sql("plans.dashboard", "daily_trend"),
    dashboard.dashboard_top_sites_trend: build_query_sql(
        "plans.dashboard", "top_sites_trend"
    ),
    dashboard.dashboard_alert_breakdown: build_query_sql(
        "plans.dashboard", "alert_breakdown"
    ),
    dashboard.dashboard_battery_by_type: build_query_sql(
        "plans.dashboard", "battery_by_type"
    ),
    dashboard.dashboard_battery_by_site: build_query_sql(
        "plans.dashboard", "battery_by_site"
    ),
    full_run.csv_to_gold_run: build_query_sql(
        "plans.gold", "site_daily_kpis", source="delivery"
    ),
    quality.raw_quality_summary: build_query_sql("plans.quality", "defect_summary"),
    quality.raw_column_profile: build_query_sql("plans.quality", "column_profile"),
    quality.unlisted_values: build_query_sql("plans.quality", "unlisted_values"),
    quality.events_dedup_by_id: build_query_sql("plans.quality", "first_copy_by_id"),
    quality.event_id_repeats: build_query_sql("plans.quality", "repeated_ids"),
    quality.event_validation: build_query_sql("plans.quality", "rule_failures"),
    quality.inactive_device_activity: build_query_sql(
        "plans.quality", "inactive_activity"
    ),
    quality.event_reference_check: build_query_sql(
        "plans.quality", "registry_mismatches"
    ),
    quality.event_site_recovery: build_query_sql("plans.quality", "recovered_sites"),
    quality.site_daily_data_quality: build_query_sql("plans.quality", "daily_repairs"),
    quality.late_arrival_report: build_query_sql("plans.quality", "arrival_delays"),
    quality.silver_reconciliation: build_query_sql(
        "plans.quality", "reconciled_dates", source="relay"
    ),
    maintenance.silver_events_incremental: build_query_sql(
        "plans.maintenance", "incrementally_loaded_events"
    ),
    maintenance.gold_daily_incremental: build_query_sql(
        "plans.maintenance", "incremental_daily_counts"
    ),
    maintenance.silver_events_partitioned: build_query_sql(
        "plans.maintenance", "partition_inventory"
    ),
    maintenance.warehouse_upkeep_run: build_query_sql(
        "plans.maintenance", "daily_view_by_stage"
    ),
    maintenance.silver_compaction: build_query_sql(
        "plans.maintenance", "compacted_dates"
    ),
    maintenance.silver_status_restate: build_query_sql(
        "plans.maintenance", "restated_flags"
    ),
    maintenance.silver_retention: build_query_sql(
        "plans.maintenance", "tiered_site_days"
    ),
    registry.device_registry_upsert: build_query_sql(
        "plans.registry", "current_devices"
    ),
    registry.device_history: build_query_sql("plans.registry", "validity_periods"),
    registry.events_by_status_at_time: build_query_sql(
        "plans.registry", "events_by_status"
    ),
    registry.firmware_change_effect: build_query_sql(
        "plans.registry", "firmware_changes"
    ),
    fleet.device_latest_state: build_query_sql("plans.fleet", "latest_state"),
    fleet.device_reporting_gaps: build_query_sql("plans.fleet", "reporting_gaps"),
    fleet.site_fleet_coverage: build_query_sql("plans.fleet", "fleet_coverage"),
    fleet.device_hourly_series: build_query_sql("plans.fleet", "hourly_series"),
    fleet.battery_drain: build_query_sql("plans.fleet", "battery_outlook"),
    fleet.device_temperature_baseline: build_query_sql(
        "plans.fleet", "temperature_baselines"
    ),
    fleet.firmware_reliability: build_query_sql(
        "plans.fleet", "critical_rates_by_firmware"
    ),
    alerts.alert_episodes: build_query_sql("plans.alerts", "episodes"),
    alerts.offline_recovery: build_query_sql("plans.alerts", "outages"),
    alerts.site_daily_availability: build_query_sql(
        "plans.alerts", "daily_availability"
    ),
    alerts.device_abnormal_activity: build_query_sql("plans.alerts", "device_grades"),
    alerts.site_anomaly_history: build_query_sql("plans.alerts", "site_grade_history"),
    sites.region_category_rollup: build_query_sql(
        "plans.sites", "region_category_totals"
    ),
    sites.site_hour_profile: build_query_sql("plans.sites", "hour_profiles"),
    streaming.stream_bronze_landing: build_query_sql("streaming", "landed_line_ranges"),
    streaming.stream_silver_events: build_query_sql("streaming", "unfilled_events"),
    streaming.stream_critical_alert_feed: build_query_sql(
        "streaming", "critical_alerts"
    ),
    streaming.stream_site_hourly_health: build_query_sql(
        "streaming", "unfilled_hourly_health"
    ),
    streaming.stream_site_alert_windows: build_query_sql(
        "streaming", "sliding_day_counts"
    ),
    streaming.stream_device_alert_totals: build_query_sql("streaming", "device_totals"),
    streaming.stream_abnormal_activity: build_query_sql("streaming", "anomaly_board"),
    streaming.stream_silent_devices: build_query_sql("streaming", "silent_devices"),
    streaming.stream_device_upsert: build_query_sql("streaming", "latest_device_rows"),
    streaming.stream_site_alert_storms: build_query_sql("streaming", "storms"),
}

QUERIES_WITHOUT_REFERENCE_SQL = [
    quality.event_sample,
    alerts.site_alert_incidents,
    estimates.approx_unique_devices,
    estimates.approx_site_quantiles,
    estimates.approx_heavy_devices,
    models.device_segments,
    models.alert_likelihood_model,
    models.battery_fill_model,
    models.site_event_forecast,
    models.reading_anomaly_scores,
]
