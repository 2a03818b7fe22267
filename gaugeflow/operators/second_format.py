"""Messages in the second format, which name their device in ``uuid_sensor`` or ``uuid_gateway``.

``{"type": "collect", "uuid_sensor": ..., "data": ..., "date": "2026-02-03 04:05:06"}`` is a reading and
``{"type": "log", "uuid_gateway": ..., "data": ..., "date": ...}`` a gateway log. The main ingest rejects both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.functions import json as J
from gaugeflow.functions.numbers import round_tenth
from gaugeflow.functions.times import device_time, to_second
from gaugeflow.operators.ingest import data_value, placeholder_name

FIELDS = T.StructType([T.StructField(name, T.VariantType()) for name in ("type", "uuid_sensor", "uuid_gateway", "data", "date", "gateway")])


def decode(raw: DataFrame) -> DataFrame:
    """The readings and logs of this format, one row per distinct ``seq``.

    Columns: id, kind (reading or log), device_id, value, message, device_time, arrival. Messages without a
    device or a valid time give no row, nor do readings whose data is no number. A log that also names its
    gateway as the main format does belongs to that format.
    """
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sent = raw.select("seq", "received_at", J.parse_object(J.decode_utf8(F.col("payload")), FIELDS).alias("m"))
    present, number = data_value(F.col("m.data"))
    fields = sent.select(
        F.col("seq").alias("id"), J.string_at(F.col("m.type")).alias("type"), J.string_at(F.col("m.uuid_sensor")).alias("sensor"),
        J.string_at(F.col("m.uuid_gateway")).alias("gateway"), J.string_at(F.col("m.gateway"), "$.uuid").isNotNull().alias("main_format"),
        present.alias("present"), number.alias("number"), J.string_at(F.col("m.data")).alias("text"), J.string_at(F.col("m.date")).alias("date"),
        to_second(F.col("received_at")).alias("arrival"))
    reading = (F.col("type") == "collect") & F.col("sensor").isNotNull() & (~F.col("present") | F.col("number").isNotNull())
    log = (F.col("type") == "log") & F.col("gateway").isNotNull() & ~F.col("main_format")
    kind = F.when(reading, F.lit("reading")).when(log, F.lit("log"))
    of_reading, of_log = F.col("kind") == "reading", F.col("kind") == "log"
    found = fields.withColumn("kind", kind).filter("kind is not null").select(
        "id", "kind", F.when(of_reading, F.col("sensor")).otherwise(F.col("gateway")).alias("device_id"),
        F.when(of_reading, round_tenth(F.col("number"))).alias("value"), F.when(of_log, F.col("text")).alias("message"),
        device_time(F.col("date"), separator=" ").alias("device_time"), "arrival")
    return found.filter("device_time is not null").dropDuplicates(["id"])


def readings(decoded: DataFrame) -> DataFrame:
    """The decoded readings as rows of the readings table."""
    return decoded.filter("kind = 'reading'").select("id", F.col("device_id").alias("sensor_id"), "value", F.col("device_time").alias("gathered_at"), F.col("arrival").alias("created_at"))


def logs(decoded: DataFrame) -> DataFrame:
    """The decoded logs as rows of the logs table, with their arrival."""
    return decoded.filter("kind = 'log'").select("id", F.col("device_id").alias("gateway_id"), "message", F.col("device_time").alias("created_at"), "arrival")


def gateway_candidates(decoded: DataFrame) -> DataFrame:
    """The gateways that logs name, under placeholder names."""
    return logs(decoded).select(F.col("gateway_id").alias("id"), placeholder_name(F.col("gateway_id")).alias("name"), F.col("id").alias("seq"), "arrival")
