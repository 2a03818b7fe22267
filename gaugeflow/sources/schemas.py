"""Fixed schemas of every stored table and input, so nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

NTZ = T.TimestampNTZType()

RAW_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", NTZ),
    T.StructField("payload", T.BinaryType()),
])

ENVIRONMENTS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", NTZ),
    T.StructField("updated_at", NTZ),
])

GATEWAYS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("environment_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", NTZ),
    T.StructField("updated_at", NTZ),
])

SENSOR_TYPES = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("created_at", NTZ),
    T.StructField("updated_at", NTZ),
])

SENSORS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("gateway_id", T.StringType()),
    T.StructField("type_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at", NTZ),
    T.StructField("updated_at", NTZ),
])

READINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("gathered_at", NTZ),
    T.StructField("created_at", NTZ),
])

RULES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("type_id", T.IntegerType()),
    T.StructField("condition", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("created_at", NTZ),
    T.StructField("updated_at", NTZ),
])

LOGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("gateway_id", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("created_at", NTZ),
])

SUBSCRIBERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("created_at", NTZ),
])

REJECTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", NTZ),
    T.StructField("reason", T.StringType()),
])

OUTBOX = T.StructType([
    T.StructField("tick", NTZ),
    T.StructField("rule_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("message", T.StringType()),
])

SENSOR_LABELS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("label", T.StringType()),
])

RULE_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("requested_at", NTZ),
    T.StructField("sensor", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("value", T.StringType()),
])

DELETE_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("rule_id", T.StringType()),
])

SUBSCRIBER_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("requested_at", NTZ),
    T.StructField("code", T.StringType()),
])

LANDINGS = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("seq", T.LongType()),
])

# Every table by its stored name. ``alert_rules`` is the rules table as landed.
TABLES: dict[str, T.StructType] = {
    "raw_messages": RAW_MESSAGES,
    "landings": LANDINGS,
    "environments": ENVIRONMENTS,
    "gateways": GATEWAYS,
    "sensor_types": SENSOR_TYPES,
    "sensors": SENSORS,
    "readings": READINGS,
    "alert_rules": RULES,
    "rules": RULES,
    "logs": LOGS,
    "subscribers": SUBSCRIBERS,
    "rejects": REJECTS,
    "outbox": OUTBOX,
    "sensor_labels": SENSOR_LABELS,
    "rule_requests": RULE_REQUESTS,
    "delete_requests": DELETE_REQUESTS,
    "subscriber_requests": SUBSCRIBER_REQUESTS,
}

# The eight tables the application keeps, plus our rejects and outbox.
STORED_TABLES = ("environments", "gateways", "sensor_types", "sensors", "readings", "rules", "logs",
                 "subscribers", "rejects", "outbox")
