"""Every query with a reference SQL statement, compared row for row with DuckDB."""

import os

import pytest

from fleetlens.plans import audit, curated, cycles, fleet, history, ingest, maintenance, repair, replay, reports, stats, withdrawal
from fleetlens.streaming import dedup as stream_dedup
from fleetlens.streaming import ingest as stream_ingest
from tests.oracle import assert_same_rows, duck

CASES = {
    "dedup_deployments": (curated.dedup_deployments_query, curated.DEDUP_DEPLOYMENTS_SQL),
    "dedup_pickups": (curated.dedup_pickups_query, curated.DEDUP_PICKUPS_SQL),
    "dedup_rides": (curated.dedup_rides_query, curated.DEDUP_RIDES_SQL),
    "vehicle_code_map": (cycles.vehicle_code_map_query, cycles.VEHICLE_CODE_MAP_SQL),
    "keymapped_deployments": (cycles.keymapped_deployments_query, cycles.KEYMAPPED_DEPLOYMENTS_SQL),
    "last_pickup": (cycles.last_pickup_query, cycles.LAST_PICKUP_SQL),
    "last_deployment_before_pickup": (cycles.last_deployment_before_pickup_query, cycles.LAST_DEPLOYMENT_BEFORE_PICKUP_SQL),
    "last_cycle": (cycles.last_cycle_query, cycles.LAST_CYCLE_SQL),
    "cycle_rides": (cycles.cycle_rides_query, cycles.CYCLE_RIDES_SQL),
    "pickup_asof_deployment": (cycles.pickup_asof_deployment_query, cycles.PICKUP_ASOF_DEPLOYMENT_SQL),
    "last_cycle_summary": (cycles.last_cycle_summary_query, cycles.LAST_CYCLE_SUMMARY_SQL),
    "vehicle_cycle_status": (cycles.vehicle_cycle_status_query, cycles.VEHICLE_CYCLE_STATUS_SQL),
    "shared_codes": (cycles.shared_codes_query, cycles.SHARED_CODES_SQL),
    "vehicle_code_history": (cycles.vehicle_code_history_query, cycles.VEHICLE_CODE_HISTORY_SQL),
    "ride_distance": (cycles.ride_distance_query, cycles.RIDE_DISTANCE_SQL),
    "ride_distance_reference_axes": (cycles.ride_distance_reference_axes_query, cycles.RIDE_DISTANCE_REFERENCE_AXES_SQL),
    "deployments_by_recency": (cycles.deployments_by_recency_query, cycles.DEPLOYMENTS_BY_RECENCY_SQL),
    "rides_by_revenue": (cycles.rides_by_revenue_query, cycles.RIDES_BY_REVENUE_SQL),
    "key_classify": (reports.key_classify_query, reports.KEY_CLASSIFY_SQL),
    "key_lookup": (reports.key_lookup_query, reports.KEY_LOOKUP_SQL),
    "top_rides": (reports.top_rides_query, reports.TOP_RIDES_SQL),
    "recent_deployments": (reports.recent_deployments_query, reports.RECENT_DEPLOYMENTS_SQL),
    "vehicle_report": (reports.vehicle_report_query, reports.VEHICLE_REPORT_SQL),
    "serving_tables_refresh": (ingest.serving_tables_refresh_query, cycles.CYCLE_RIDES_SQL),
    "feed_counts": (ingest.feed_counts_query, ingest.FEED_COUNTS_SQL),
    "dedup_summary": (ingest.dedup_summary_query, ingest.DEDUP_SUMMARY_SQL),
    "dedup_message": (ingest.dedup_message_query, ingest.DEDUP_MESSAGE_SQL),
    "conflicting_versions": (audit.conflicting_versions_query, audit.CONFLICTING_VERSIONS_SQL),
    "late_arrivals": (audit.late_arrivals_query, audit.LATE_ARRIVALS_SQL),
    "daily_feed_volumes": (audit.daily_feed_volumes_query, audit.DAILY_FEED_VOLUMES_SQL),
    "ride_quality_flags": (audit.ride_quality_flags_query, audit.RIDE_QUALITY_FLAGS_SQL),
    "task_quality_flags": (audit.task_quality_flags_query, audit.TASK_QUALITY_FLAGS_SQL),
    "vehicle_ride_share": (audit.vehicle_ride_share_query, audit.VEHICLE_RIDE_SHARE_SQL),
    "heavy_hitter_keys": (stats.heavy_hitter_keys_query, stats.HEAVY_HITTER_KEYS_SQL),
    "curated_table_load": (maintenance.curated_table_load_query, curated.DEDUP_RIDES_SQL),
    "curated_upsert": (maintenance.curated_upsert_query, maintenance.CURATED_UPSERT_SQL),
    "affected_vehicle_refresh": (maintenance.affected_vehicle_refresh_query, maintenance.AFFECTED_VEHICLE_REFRESH_SQL),
    "streaming_dedup_rides": (stream_dedup.streaming_dedup_rides_query, curated.DEDUP_RIDES_SQL),
    "streaming_dedup_tasks": (stream_dedup.streaming_dedup_tasks_query, curated.STREAMING_DEDUP_TASKS_SQL),
    "streaming_feed_counts": (stream_ingest.streaming_feed_counts_query, ingest.FEED_COUNTS_SQL),
    "cache_hit_replay": (replay.cache_hit_replay_query, replay.CACHE_HIT_REPLAY_SQL),
    "ride_line": (reports.ride_line_query, reports.RIDE_LINE_SQL),
    "deployment_line": (reports.deployment_line_query, reports.DEPLOYMENT_LINE_SQL),
    "vehicle_report_text": (reports.vehicle_report_text_query, reports.VEHICLE_REPORT_TEXT_SQL),
    "full_key_reports": (reports.full_key_reports_query, reports.FULL_KEY_REPORTS_SQL),
    "request_log_answers": (reports.request_log_answers_query, reports.REQUEST_LOG_ANSWERS_SQL),
    "unmatched_key_hints": (reports.unmatched_key_hints_query, reports.UNMATCHED_KEY_HINTS_SQL),
    "feed_glob_scan": (ingest.feed_glob_scan_query, ingest.FEED_GLOB_SCAN_SQL),
    "daily_fleet_utilisation": (fleet.daily_fleet_utilisation_query, fleet.DAILY_FLEET_UTILISATION_SQL),
    "street_vehicle_idle_time": (fleet.street_vehicle_idle_time_query, fleet.STREET_VEHICLE_IDLE_TIME_SQL),
    "area_turnover": (fleet.area_turnover_query, fleet.AREA_TURNOVER_SQL),
    "curated_record_history": (history.curated_record_history_query, history.CURATED_RECORD_HISTORY_SQL),
    "revenue_ledger": (history.revenue_ledger_query, history.REVENUE_LEDGER_SQL),
    "damaged_key_repair": (repair.damaged_key_repair_query, repair.DAMAGED_KEY_REPAIR_SQL),
    "withdraw_delivery": (withdrawal.withdraw_delivery_query, withdrawal.WITHDRAW_DELIVERY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    query, sql = CASES[name]
    _, expected = duck(data_dir, sql)
    assert_same_rows(query(spark, data_dir), expected)
