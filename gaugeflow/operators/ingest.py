"""From landed raw messages to classified messages, readings, gateway logs, rejects and devices.

``decode_messages`` is the one parse of the raw payloads. It reads each top-level field once,
derives every value later steps need, and projects to a narrow row before the single shuffle that
collapses landing copies (rows sharing a ``seq``). Everything else in this module is a narrow
projection or filter of that frame, so a job that needs several outputs parses once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions import json as J
from gaugeflow.functions.numbers import is_finite, number_from_text, round_tenth
from gaugeflow.functions.times import device_time, to_second

BRANCHES = ("publication", "identification", "log")
DROPPED = "dropped"

# Reject reasons in the order they are tested; the first that applies is reported.
REASONS = ("malformed_json", "unknown_type", "missing_id", "bad_value", "bad_timestamp")

# Device drivers that register a typed sensor, with their sensor type ids.
DRIVER_TYPES = {"temperature": 1, "humidity": 2, "conductivity": 3, "ph": 4, "pressure": 5, "wind": 6}

PLACEHOLDER_PREFIX = "temporary_name_"


def data_value(data: Column) -> tuple[Column, Column]:
    """(present_and_not_null, finite double or NULL) for a publication's ``data`` variant."""
    present = data.isNotNull() & ~J.is_json_null(data)
    from_number = F.when(J.is_json_number(data), F.try_variant_get(data, "$", "double"))
    from_number = F.when(is_finite(from_number), from_number)
    from_text = F.when(J.is_json_string(data), number_from_text(F.try_variant_get(data, "$", "string")))
    return present, F.coalesce(from_number, from_text)


def decode_messages(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per distinct ``seq``: its routing branch, reject reason and normalised fields.

    Columns: seq, received_at, arrival (received_at in whole seconds), msg_type, branch, reason,
    sensor_id, gateway_id, gateway_name, value, gathered_at, message, devices (array of variant,
    identifications only). ``dedupe=False`` skips collapsing landing copies, for streams that
    collapse them against stored state instead.
    """
    # Repeated keys in a JSON object keep their last value, as JSON readers generally do; without
    # this setting the VARIANT parser would reject the whole message.
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = J.decode_utf8(F.col("payload"))
    parsed = raw.select("seq", "received_at", text.alias("_text")).select(
        "seq", "received_at", "_text", J.parse_object(F.col("_text")).alias("_env")
    )
    env = F.col("_env")
    is_obj = env.isNotNull()
    msg_type = F.when(is_obj, J.string_at(env["type"]))
    branch = F.when(msg_type.isin(*BRANCHES), msg_type).otherwise(F.lit(DROPPED))
    sensor_id = J.string_at(env["uuid"])
    gateway_id = J.string_at(env["gateway"], "$.uuid")
    gateway_name = J.string_at(env["gateway"], "$.name")
    present, number = data_value(env["data"])
    gathered_text = J.string_at(env["gathered_at"])
    gathered = device_time(gathered_text)

    step1 = parsed.select(
        "seq",
        "received_at",
        is_obj.alias("_is_obj"),
        msg_type.alias("msg_type"),
        branch.alias("branch"),
        sensor_id.alias("sensor_id"),
        gateway_id.alias("gateway_id"),
        gateway_name.alias("gateway_name"),
        present.alias("_present"),
        number.alias("_number"),
        gathered.alias("gathered_at"),
        J.string_at(env["data"]).alias("_data_text"),
        J.array_of(env["devices"]).alias("_devices"),
    )
    b = F.col("branch")
    reason = (
        F.when(~F.col("_is_obj"), F.lit("malformed_json"))
        .when(b == DROPPED, F.lit("unknown_type"))
        .when((b == "publication") & F.col("sensor_id").isNull(), F.lit("missing_id"))
        .when(b.isin("log", "identification") & F.col("gateway_id").isNull(), F.lit("missing_id"))
        .when((b == "publication") & F.col("_present") & F.col("_number").isNull(), F.lit("bad_value"))
        .when(F.col("gathered_at").isNull(), F.lit("bad_timestamp"))
    )
    out = step1.select(
        "seq",
        "received_at",
        to_second(F.col("received_at")).alias("arrival"),
        "msg_type",
        "branch",
        reason.alias("reason"),
        F.when(b == "publication", F.col("sensor_id")).alias("sensor_id"),
        F.when(b != DROPPED, F.col("gateway_id")).alias("gateway_id"),
        F.when(b == "identification", F.col("gateway_name")).alias("gateway_name"),
        F.when(b == "publication", round_tenth(F.col("_number"))).alias("value"),
        "gathered_at",
        F.when(b == "log", F.col("_data_text")).alias("message"),
        F.when(b == "identification", F.col("_devices")).alias("devices"),
    )
    # Rows sharing a seq are identical copies; keep one. Partial aggregation drops copies that
    # share a partition before the shuffle.
    return out.dropDuplicates(["seq"]) if dedupe else out


def route_messages(decoded: DataFrame) -> DataFrame:
    return decoded.select("seq", "received_at", "msg_type", "branch")


def valid(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNull())


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Messages that cannot be stored, with the first failing reason; no payload is kept."""
    return decoded.filter(F.col("reason").isNotNull()).select("seq", "received_at", "reason")


def readings(decoded: DataFrame) -> DataFrame:
    """Valid publications as stored readings: id = seq, rounded value, device and arrival seconds."""
    return valid(decoded).filter(F.col("branch") == "publication").select(
        F.col("seq").alias("id"),
        "sensor_id",
        "value",
        "gathered_at",
        F.col("arrival").alias("created_at"),
    )


def gateway_logs(decoded: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Valid log messages; ``created_at`` is the device time of the log.

    ``with_arrival`` keeps the arrival second too, which partitions the stored logs.
    """
    extra = ["arrival"] if with_arrival else []
    return valid(decoded).filter(F.col("branch") == "log").select(
        F.col("seq").alias("id"),
        "gateway_id",
        "message",
        F.col("gathered_at").alias("created_at"),
        *extra,
    )


def device_elements(decoded: DataFrame) -> DataFrame:
    """Every element of the device list of valid identifications, in order, with its parts.

    Columns: seq, pos, gateway_id, arrival, sensor_id (string uuid or NULL), name, driver (string
    or NULL), type_id (NULL unless the driver is one of the six typed drivers).
    """
    ident = valid(decoded).filter(F.col("branch") == "identification")
    exploded = ident.select("seq", "gateway_id", "arrival", F.posexplode("devices").alias("pos", "_dev"))
    dev = F.col("_dev")
    driver = J.string_at(dev, "$.driver")
    driver_map = F.create_map(*[x for k, v in DRIVER_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return exploded.select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        "gateway_id",
        J.string_at(dev, "$.uuid").alias("sensor_id"),
        J.text_at(dev, "$.name").alias("name"),
        driver.alias("driver"),
        F.try_element_at(driver_map, driver).cast("int").alias("type_id"),
        "arrival",
    )


def announced_devices(decoded: DataFrame) -> DataFrame:
    """One row per announced typed sensor: a device object with a string uuid and a typed driver."""
    return device_elements(decoded).filter(F.col("sensor_id").isNotNull() & F.col("type_id").isNotNull()).select(
        "seq", "pos", "gateway_id", "sensor_id", "name", "driver", "type_id", "arrival"
    )


def placeholder_name(id_col: Column) -> Column:
    return F.concat(F.lit(PLACEHOLDER_PREFIX), id_col)
