"""Job registry. Each job takes a SparkSession and a data directory, and returns a DataFrame."""

from spokewise.dispatch import (
    fleet,
    neighbours,
    notifications,
    routes,
    service_areas,
    transfers,
    visits,
    work_queue,
)
from spokewise.ingestion import archive, directory, extract, load, manifests
from spokewise.learning import anomalies, clusters, predictors
from spokewise.maintenance import compaction, replay, retention, upkeep
from spokewise.models import (
    alerts,
    audit,
    kpis,
    latest_state,
    staging,
    velocity,
    zone_health,
    zoning,
)
from spokewise.plans import board, build, cycle, refresh
from spokewise.quality import column_checks, feeds, freshness, landing, rule_checks
from spokewise.reports import (
    alert_tuning,
    commuting,
    dashboard,
    demand,
    estimates,
    polls,
    reliability,
    series,
    shortages,
    trips,
)
from spokewise.streaming import alerts as live_alerts
from spokewise.streaming import loading, monitoring, tiles
from spokewise.streaming import velocity as live_velocity

JOBS_BY_AREA = {
    "Ingestion": (
        load.load_snapshots,
        load.load_validated_snapshots,
        load.load_rejects,
        load.load_run_stats,
        extract.extract_snapshot_folders,
        extract.extract_poll_report,
        archive.archive_raw_feeds,
        manifests.feed_manifest_urls,
        directory.station_directory_upsert,
        directory.station_information_history,
    ),
    "Models": (
        staging.staged_snapshots,
        velocity.station_velocity,
        zoning.zoned_snapshots,
        alerts.rebalancing_alerts,
        alerts.alert_history,
        zone_health.zone_health,
        latest_state.latest_station_state,
        audit.ingestion_audit,
        audit.unhealthy_hours_today,
        kpis.system_kpis,
        kpis.system_kpis_with_settings,
    ),
    "Plans": (
        build.build_all_models,
        refresh.refresh_newest_day,
        cycle.feeds_to_alerts,
        board.operations_board,
    ),
    "Quality": (
        column_checks.model_schema_checks,
        rule_checks.model_rule_checks,
        freshness.source_freshness,
        feeds.feed_document_checks,
        feeds.feed_field_drift,
        feeds.feed_delivery_lateness,
        feeds.orphan_stations,
        landing.stored_snapshot_validation,
        landing.derived_column_reconciliation,
        landing.repeated_snapshot_keys,
    ),
    "Maintenance": (
        replay.replay_merge_snapshots,
        compaction.compact_snapshots,
        retention.expire_old_snapshots,
        upkeep.maintain_landing_table,
    ),
    "Dispatch": (
        work_queue.dispatch_queue,
        notifications.alert_changes,
        neighbours.nearest_donor_stations,
        neighbours.pickup_dropoff_matching,
        neighbours.shortage_hotspots,
        transfers.zone_transfer_plan,
        routes.truck_routes,
        fleet.fleet_coverage,
        service_areas.service_area_lookup,
        visits.rebalancing_visits,
    ),
    "Reports": (
        dashboard.zone_dashboard_tiles,
        dashboard.hourly_availability_curve,
        dashboard.availability_rollup,
        polls.emptiest_and_fullest_stations,
        polls.availability_ranking,
        series.station_day_ago_comparison,
        series.quarter_hour_series,
        series.smoothed_velocity,
        shortages.empty_and_full_episodes,
        shortages.station_service_levels,
        shortages.chronic_shortage_stations,
        shortages.status_transitions,
        commuting.rush_hour_zone_flow,
        commuting.commuter_station_roles,
        commuting.overnight_stock_changes,
        commuting.station_hourly_profile,
        demand.lost_trips_estimate,
        demand.opening_stock_targets,
        trips.stock_trip_reconciliation,
        trips.zone_trip_flows,
        alert_tuning.alert_threshold_sweep,
        alert_tuning.imminent_empty_backtest,
        reliability.daily_ingestion_uptime,
        reliability.station_feed_reliability,
        reliability.disabled_equipment,
        estimates.approx_station_coverage,
        estimates.approx_report_lag_quantiles,
        estimates.approx_velocity_quantiles,
    ),
    "Learning": (
        predictors.stockout_risk_model,
        predictors.bikes_forecast_model,
        clusters.station_usage_clusters,
        clusters.fitted_zone_centres,
        anomalies.station_anomaly_scores,
    ),
    "Streaming": (
        loading.stream_load_snapshots,
        loading.stream_deduplicate_snapshots,
        live_velocity.stream_station_velocity,
        live_alerts.stream_active_alerts,
        live_alerts.stream_shortage_incidents,
        monitoring.stream_hourly_audit,
        monitoring.stream_freshness_alarms,
        tiles.stream_station_state,
        tiles.stream_sliding_zone_availability,
    ),
}
JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
