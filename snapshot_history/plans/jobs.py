"""Every job by name, for the command line and the test suite.

A job takes ``(spark, tables_dir)`` and returns a DataFrame; optional
parameters keep their defaults here.
"""

from __future__ import annotations

from snapshot_history.plans import (
    dimension, dropout, feeds, load_audit, loads, network, reports, stability, station_matching, validation, version_trace,
    warehouse,
)
from snapshot_history.streaming import dimension as stream_dimension
from snapshot_history.streaming import feeds as stream_feeds

JOBS = {
    # loading
    "conform_feeds": feeds.conform_feeds,
    "dedupe_conformed_snapshots": feeds.dedupe_conformed_snapshots,
    "station_fingerprints": feeds.station_fingerprints,
    "lookup_country_keys": feeds.lookup_country_keys,
    "load_bo_day": loads.load_bo_day,
    "load_gt_day": loads.load_gt_day,
    "load_hn_day_merged": loads.load_hn_day_merged,
    "backfill_days": loads.backfill_days,
    "correct_stored_days": warehouse.correct_stored_days,
    "load_rejection_counts": loads.load_rejection_counts,
    # feed checks
    "conflicting_station_days": feeds.conflicting_station_days,
    "quarantine_invalid_feed_rows": feeds.quarantine_invalid_feed_rows,
    "late_arrivals": feeds.late_arrivals,
    "placeholder_station_report": feeds.placeholder_station_report,
    "feed_schema_check": feeds.feed_schema_check,
    "column_profile": feeds.column_profile,
    "fact_feed_reconciliation": feeds.fact_feed_reconciliation,
    # history and dimension
    "change_flags": dimension.change_flags,
    "run_numbers": dimension.run_numbers,
    "station_runs": dimension.station_runs,
    "stable_station_dimension": stability.stable_station_dimension,
    "version_survival": stability.version_survival,
    "match_replaced_inventory": station_matching.match_replaced_inventory,
    "rebuild_station_dimension": dimension.rebuild_station_dimension,
    "expand_versions_to_days": dimension.expand_versions_to_days,
    "dimension_diff": dimension.dimension_diff,
    "version_overlap_check": dimension.version_overlap_check,
    "version_chain": dimension.version_chain,
    "dimension_fact_consistency": dimension.dimension_fact_consistency,
    "station_state_as_of": dimension.station_state_as_of,
    "attach_version_keys": dimension.attach_version_keys,
    "country_rollup": dimension.country_rollup,
    "renamed_station_history": dimension.renamed_station_history,
    "incremental_dimension_update": dimension.incremental_dimension_update,
    # warehouse
    "bootstrap_warehouse": warehouse.bootstrap_warehouse,
    "load_country_dimension": warehouse.load_country_dimension,
    "next_object_key": warehouse.next_object_key,
    "register_source_object": warehouse.register_source_object,
    "register_fact_partitions": warehouse.register_fact_partitions,
    "rerun_duplicates_in_fact": warehouse.rerun_duplicates_in_fact,
    "dedupe_fact": warehouse.dedupe_fact,
    "fingerprint_verification": warehouse.fingerprint_verification,
    "fingerprint_collisions": warehouse.fingerprint_collisions,
    "refresh_warehouse_daily": warehouse.refresh_warehouse_daily,
    # reports
    "station_lifecycle_summary": reports.station_lifecycle_summary,
    "decommissioned_still_reporting": reports.decommissioned_still_reporting,
    "controller_rehoming": reports.controller_rehoming,
    "technology_migrations": reports.technology_migrations,
    "coordinate_quality": reports.coordinate_quality,
    "site_colocation": reports.site_colocation,
    "daily_inventory_counts": reports.daily_inventory_counts,
    "stale_stations": reports.stale_stations,
    "new_stations_per_day": reports.new_stations_per_day,
    "reporting_gaps": reports.reporting_gaps,
    "station_uptime_ratio": reports.station_uptime_ratio,
    "daily_change_summary": reports.daily_change_summary,
    "station_status_durations": reports.station_status_durations,
    "monthly_inventory_summary": reports.monthly_inventory_summary,
    "vendor_technology_pivot": reports.vendor_technology_pivot,
    "version_churn_top_k": reports.version_churn_top_k,
    "energy_source_mix": reports.energy_source_mix,
    "approx_distinct_stations_daily": reports.approx_distinct_stations_daily,
    "approx_altitude_quantiles": reports.approx_altitude_quantiles,
    "audit_sample": reports.audit_sample,
    "attribute_change_log": reports.attribute_change_log,
    "attribute_change_counts": reports.attribute_change_counts,
    "station_identity_groups": reports.station_identity_groups,
    "controller_station_counts": reports.controller_station_counts,
    "version_length_profile": reports.version_length_profile,
    "station_rename_events": reports.station_rename_events,
    "station_uptime_by_month": reports.station_uptime_by_month,
    "predict_station_dropout": dropout.predict_station_dropout,
    # streaming
    "stream_feeds_to_fact": stream_feeds.stream_feeds_to_fact,
    "stream_inventory_counts": stream_feeds.stream_inventory_counts,
    "stream_station_dimension": stream_dimension.stream_station_dimension,
    # network and release
    "outage_incidents": network.outage_incidents,
    "nearest_stations": network.nearest_stations,
    "validate_warehouse": validation.validate_warehouse,
    "record_load_batches": load_audit.record_load_batches,
    "reprocess_rejected_rows": load_audit.reprocess_rejected_rows,
    "version_key_history": version_trace.version_key_history,
}
