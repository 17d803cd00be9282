"""Physical plans: no Cartesian products, nested loops or Python evaluation; trimming before shuffles."""

import pytest

from fleetlens.plans import audit, cycles, curated, maintenance, replay, reports, stats

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    curated.dedup_rides_query, cycles.cycle_rides_query, cycles.pickup_asof_deployment_query,
    cycles.keymapped_deployments_query, reports.vehicle_report_query, reports.vehicle_report_text_query,
    reports.key_lookup_query, reports.request_log_answers_query, audit.vehicle_ride_share_query,
    stats.heavy_hitter_keys_query, maintenance.affected_vehicle_refresh_query, replay.cache_hit_replay_query,
    stats.approx_ride_quantiles_query,
])
def test_no_quadratic_or_python_operators(spark, sf001, query):
    p = plan(query(spark, sf001))
    for op in FORBIDDEN:
        assert op not in p


@pytest.mark.parametrize("query", [
    cycles.cycle_rides_query, cycles.rides_by_revenue_query, reports.vehicle_report_query,
    curated.dedup_pickups_query, cycles.pickup_asof_deployment_query,
])
def test_every_window_is_partitioned(spark, sf001, query):
    for line in plan(query(spark, sf001)).splitlines():
        if line.lstrip(" :+-").startswith("Window "):
            assert "], [], [" not in line, line


def test_dedup_trims_before_the_shuffle(spark, sf001):
    p = curated.dedup_rides_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in p and "Partial" in p


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan(cycles.ride_distance_query(spark, sf001))
    assert "source_file" not in p.split("ReadSchema:")[1].split("\n")[0]
