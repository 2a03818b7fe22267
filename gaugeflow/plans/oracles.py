"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each statement reads the input tables as views under their names. Queries over landed payloads
are checked against a message-by-message model in the tests instead, since their decoding rules
(dropping invalid UTF-8, strict JSON typing) are not plain SQL.
"""

from __future__ import annotations

from gaugeflow.plans import alerting, catalog, ingest, monitoring, rules

ORACLES: dict[str, str] = {
    "typed_readings": alerting.TYPED_READINGS_SQL,
    "latest_per_type": alerting.LATEST_PER_TYPE_SQL,
    "latest_per_sensor": alerting.LATEST_PER_SENSOR_SQL,
    "active_subscribers": alerting.ACTIVE_SUBSCRIBERS_SQL,
    "current_conditions": alerting.CURRENT_CONDITIONS_SQL,
    "fired_rules": alerting.FIRED_RULES_SQL,
    "rule_evaluation_trace": alerting.RULE_EVALUATION_TRACE_SQL,
    "dead_rules": alerting.DEAD_RULES_SQL,
    "alert_notifications": alerting.ALERT_NOTIFICATIONS_SQL,
    "alert_replay": alerting.ALERT_REPLAY_SQL,
    "rule_fire_summary": alerting.RULE_FIRE_SUMMARY_SQL,
    "alert_episodes": alerting.ALERT_EPISODES_SQL,
    "conditions_replay": alerting.CONDITIONS_REPLAY_SQL,
    "replay_outbox_volume": alerting.REPLAY_OUTBOX_VOLUME_SQL,
    "latest_per_environment_type": alerting.LATEST_PER_ENVIRONMENT_TYPE_SQL,
    "alert_load_per_code": alerting.ALERT_LOAD_PER_CODE_SQL,
    "sensor_value_jumps": monitoring.SENSOR_VALUE_JUMPS_SQL,
    "hourly_type_profile": monitoring.HOURLY_TYPE_PROFILE_SQL,
    "validate_rule_requests": rules.VALIDATE_RULE_REQUESTS_SQL,
    "create_rules": rules.CREATE_RULES_SQL,
    "list_rules": rules.LIST_RULES_SQL,
    "rule_report_pages": rules.RULE_REPORT_PAGES_SQL,
    "delete_rules": rules.DELETE_RULES_SQL,
    "register_subscribers": rules.REGISTER_SUBSCRIBERS_SQL,
    "rule_command_log": rules.RULE_COMMAND_LOG_SQL,
    "duplicate_rules": rules.DUPLICATE_RULES_SQL,
    "duplicate_subscriber_codes": rules.DUPLICATE_SUBSCRIBER_CODES_SQL,
    "rules_per_label": rules.RULES_PER_LABEL_SQL,
    "orphan_rows": catalog.ORPHAN_ROWS_SQL,
    "cascade_delete": catalog.CASCADE_DELETE_SQL,
    "retire_sensor_type": catalog.RETIRE_SENSOR_TYPE_SQL,
    "seed_dimensions": catalog.SEED_DIMENSIONS_SQL,
    "placeholder_devices": catalog.PLACEHOLDER_DEVICES_SQL,
    "sensor_type_census": catalog.SENSOR_TYPE_CENSUS_SQL,
    "environment_inventory": catalog.ENVIRONMENT_INVENTORY_SQL,
    "label_name_mismatches": catalog.LABEL_NAME_MISMATCHES_SQL,
    "untyped_reading_share": monitoring.UNTYPED_READING_SHARE_SQL,
    "sensor_reading_stats": monitoring.SENSOR_READING_STATS_SQL,
    "daily_type_stats": monitoring.DAILY_TYPE_STATS_SQL,
    "stale_sensors": monitoring.STALE_SENSORS_SQL,
    "reporting_gaps": monitoring.REPORTING_GAPS_SQL,
    "sensor_uptime_daily": monitoring.SENSOR_UPTIME_DAILY_SQL,
    "late_readings_by_sensor": monitoring.LATE_READINGS_BY_SENSOR_SQL,
    "suspect_device_clocks": monitoring.SUSPECT_DEVICE_CLOCKS_SQL,
    "duplicate_landings": ingest.DUPLICATE_LANDINGS_SQL,
    "out_of_order_landings": ingest.OUT_OF_ORDER_LANDINGS_SQL,
    "preview_rule_requests": alerting.PREVIEW_RULE_REQUESTS_SQL,
    "missed_alerts": alerting.MISSED_ALERTS_SQL,
    "flapping_rules": alerting.FLAPPING_RULES_SQL,
    "reservoir_levels_daily": monitoring.RESERVOIR_LEVELS_DAILY_SQL,
}
