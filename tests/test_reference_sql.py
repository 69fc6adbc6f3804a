"""Every job whose result SQL can state is checked against DuckDB over the same raw tables."""

from __future__ import annotations

import os

import pytest

from activity_segments.plans import activity, contracts, geo, incremental, ingest, inputs, network, segments, streams
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for

CASES = {
    "scan_table": (ingest.scan_table, ingest.SCAN_TABLE_SQL),
    "ingest_events": (ingest.ingest_events, ingest.INGEST_EVENTS_SQL),
    "repair_event_dates": (ingest.repair_event_dates, ingest.REPAIR_EVENT_DATES_SQL),
    "event_timestamps": (ingest.event_timestamps, ingest.EVENT_TIMESTAMPS_SQL),
    "validation_summary": (ingest.validation_summary, ingest.VALIDATION_SUMMARY_SQL),
    "dedupe_events": (ingest.dedupe_events, ingest.DEDUPE_EVENTS_SQL),
    "ingest_clients": (ingest.ingest_clients, ingest.INGEST_CLIENTS_SQL),
    "ingest_antennas": (ingest.ingest_antennas, ingest.INGEST_ANTENNAS_SQL),
    "ingest_cities": (ingest.ingest_cities, ingest.INGEST_CITIES_SQL),
    "late_events": (ingest.late_events, ingest.LATE_EVENTS_SQL),
    "unknown_client_events": (ingest.unknown_client_events, ingest.UNKNOWN_CLIENT_EVENTS_SQL),
    "duplicate_clients": (ingest.duplicate_clients, ingest.DUPLICATE_CLIENTS_SQL),
    "event_hour_of_week": (activity.event_hour_of_week, activity.EVENT_HOUR_OF_WEEK_SQL),
    "event_day_hour": (activity.event_day_hour, activity.EVENT_DAY_HOUR_SQL),
    "active_slots": (activity.active_slots, activity.ACTIVE_SLOTS_SQL),
    "activity_vectors": (activity.activity_vectors, activity.ACTIVITY_VECTORS_SQL),
    "weekly_active_slots": (activity.weekly_active_slots, activity.WEEKLY_ACTIVE_SLOTS_SQL),
    "profile_stability": (activity.profile_stability, activity.PROFILE_STABILITY_SQL),
    "slot_event_histogram": (activity.slot_event_histogram, activity.SLOT_EVENT_HISTOGRAM_SQL),
    "antenna_slot_load": (activity.antenna_slot_load, activity.ANTENNA_SLOT_LOAD_SQL),
    "client_antenna_reach": (activity.client_antenna_reach, activity.CLIENT_ANTENNA_REACH_SQL),
    "top_clients_by_events": (activity.top_clients_by_events, activity.TOP_CLIENTS_BY_EVENTS_SQL),
    "top_antennas_by_clients": (activity.top_antennas_by_clients, activity.TOP_ANTENNAS_BY_CLIENTS_SQL),
    "daily_event_counts": (activity.daily_event_counts, activity.DAILY_EVENT_COUNTS_SQL),
    "antenna_profiles": (activity.antenna_profiles, activity.ANTENNA_PROFILES_SQL),
    "antenna_peak_hours": (activity.antenna_peak_hours, activity.ANTENNA_PEAK_HOURS_SQL),
    "antenna_movements": (activity.antenna_movements, activity.ANTENNA_MOVEMENTS_SQL),
    "city_visitor_groups": (geo.city_visitor_groups, geo.CITY_VISITOR_GROUPS_SQL),
    "segment_transition_matrix": (segments.segment_transition_matrix, segments.SEGMENT_TRANSITION_MATRIX_SQL),
    "city_segment_drift": (segments.city_segment_drift, segments.CITY_SEGMENT_DRIFT_SQL),
    "client_home_antenna": (activity.client_home_antenna, activity.CLIENT_HOME_ANTENNA_SQL),
    "compare_antennas": (activity.compare_antennas, activity.COMPARE_ANTENNAS_SQL),
    "antennas_in_cities": (geo.antennas_in_cities, geo.ANTENNAS_IN_CITIES_SQL),
    "city_slot_activity": (geo.city_slot_activity, geo.CITY_SLOT_ACTIVITY_SQL),
    "city_event_totals": (geo.city_event_totals, geo.CITY_EVENT_TOTALS_SQL),
    "antennas_without_city": (geo.antennas_without_city, geo.ANTENNAS_WITHOUT_CITY_SQL),
    "export_text_lines": (streams.export_text_lines, streams.EXPORT_TEXT_LINES_SQL),
    "streaming_antenna_slot_counts": (streams.streaming_antenna_slot_counts, streams.STREAMING_ANTENNA_SLOT_COUNTS_SQL),
    "streaming_event_validation": (streams.streaming_event_validation, ingest.INGEST_EVENTS_SQL),
    "streaming_profile_update": (streams.streaming_profile_update, activity.ACTIVE_SLOTS_SQL),
    "incremental_event_load": (incremental.incremental_event_load, ingest.INGEST_EVENTS_SQL),
    "merge_daily_profiles": (incremental.merge_daily_profiles, incremental.MERGE_DAILY_PROFILES_SQL),
    "segment_export_partitioned": (segments.segment_export_partitioned, segments.SEGMENT_EXPORT_PARTITIONED_SQL),
    "streaming_segment_scoring": (streams.streaming_segment_scoring, segments.STREAMING_SEGMENT_SCORING_SQL),
    "reproducible_segments": (segments.reproducible_segments, segments.REPRODUCIBLE_SEGMENTS_SQL),
    "silhouette": (segments.silhouette, segments.SILHOUETTE_SQL),
    "silhouette_per_cluster": (segments.silhouette_per_cluster, segments.SILHOUETTE_PER_CLUSTER_SQL),
    "contingency_table": (segments.contingency_table, segments.CONTINGENCY_TABLE_SQL),
    "cluster_label_map": (segments.cluster_label_map, segments.CLUSTER_LABEL_MAP_SQL),
    "cluster_purity": (segments.cluster_purity, segments.CLUSTER_PURITY_SQL),
    "rms_distance": (segments.rms_distance, segments.RMS_DISTANCE_SQL),
    "compare_profiles": (segments.compare_profiles, segments.COMPARE_PROFILES_SQL),
    "segment_sizes": (segments.segment_sizes, segments.SEGMENT_SIZES_SQL),
    "centre_profiles": (segments.centre_profiles, segments.CENTRE_PROFILES_SQL),
    "cluster_peak_slots": (segments.cluster_peak_slots, segments.CLUSTER_PEAK_SLOTS_SQL),
    "nearest_centre_distances": (segments.nearest_centre_distances, segments.NEAREST_CENTRE_DISTANCES_SQL),
    "profile_outliers": (segments.profile_outliers, segments.PROFILE_OUTLIERS_SQL),
    "enrich_assignments": (segments.enrich_assignments, segments.ENRICH_ASSIGNMENTS_SQL),
    "segment_demographics": (segments.segment_demographics, segments.SEGMENT_DEMOGRAPHICS_SQL),
    "antenna_segment_share": (segments.antenna_segment_share, segments.ANTENNA_SEGMENT_SHARE_SQL),
    "multi_segment_clients": (segments.multi_segment_clients, segments.MULTI_SEGMENT_CLIENTS_SQL),
    "segment_shift_between_weeks": (segments.segment_shift_between_weeks, segments.SEGMENT_SHIFT_BETWEEN_WEEKS_SQL),
    "daily_segment_counts": (segments.daily_segment_counts, segments.DAILY_SEGMENT_COUNTS_SQL),
    "segment_by_city": (segments.segment_by_city, segments.SEGMENT_BY_CITY_SQL),
    "ingest_contract_periods": (contracts.ingest_contract_periods, contracts.INGEST_CONTRACT_PERIODS_SQL),
    "segment_churn": (contracts.segment_churn, contracts.SEGMENT_CHURN_SQL),
    "commuter_flows": (geo.commuter_flows, geo.COMMUTER_FLOWS_SQL),
    "erase_former_clients": (contracts.erase_former_clients, contracts.ERASE_FORMER_CLIENTS_SQL),
    "anonymous_segment_release": (segments.anonymous_segment_release, segments.ANONYMOUS_SEGMENT_RELEASE_SQL),
    "sector_traffic": (network.sector_traffic, network.SECTOR_TRAFFIC_SQL),
}

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    root = data_root()
    path = os.path.join(root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    con = duck_for(folder)
    assert_same_rows(job(spark, folder), con.sql(sql))


def test_report_rows_are_the_demographic_join(spark, folder):
    from activity_segments.plans import model

    report = model.segmentation_report(spark, folder)
    assert set(r["K"] for r in report.select("K").distinct().collect()) <= {0, 1}
    sql = (
        'SELECT "clientId", "antennaId", age, gender, nat, civil, "socioEco" '
        f"FROM ({segments.SEGMENT_EXPORT_PARTITIONED_SQL}) AS rows"
    )
    assert_same_rows(report.drop("K"), duck_for(folder).sql(sql))


def test_rejects_are_the_rows_validation_does_not_accept(spark, folder):
    rejects = ingest.event_rejects(spark, folder)
    assert rejects.where("reason IS NULL OR reason = ''").count() == 0
    sql = (
        "SELECT raw_client_id AS client_id, raw_date AS date, raw_antenna_id AS antenna_id, file_name "
        f"FROM ({inputs.CLASSIFIED_EVENTS_SQL}) AS classified WHERE NOT accepted"
    )
    assert_same_rows(rejects.drop("reason"), duck_for(folder).sql(sql))


def test_fitted_centres_keep_their_laws(spark, folder):
    from activity_segments.plans import model

    centres = model.fit_segments(spark, folder).collect()
    profiles = duck_for(folder).sql(f"SELECT count(*) FROM ({activity.ACTIVE_SLOTS_SQL}) AS p").fetchall()[0][0]
    members = {r["cluster"]: r["members"] for r in centres}
    assert sorted(members) == [0, 1] and sum(members.values()) == profiles
    assert len(centres) == 2 * 168
    for r in centres:
        assert 0.0 <= r["value"] <= 1.0
        assert abs(r["value"] * r["members"] - round(r["value"] * r["members"])) < 1e-6
