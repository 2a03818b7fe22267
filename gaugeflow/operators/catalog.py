"""Self-maintaining device catalog: merging one batch of messages into sensors and gateways.

Each catalog row carries its provenance so that merging is order-independent: a sensor row is
``announced`` (set by the device announcement with the greatest ``(seq, pos)``), ``stored`` (a row
that existed before any merge) or a ``placeholder`` (created by the lowest-seq publication of an
unknown sensor). The winner per id is announced over stored over placeholder; among announcements
the last wins, among placeholders the first. Gateways are stored rows, or else the lowest-seq
identification or log that named them. Because the merge is a grouped maximum, cutting the message
log into batches anywhere, in any order, gives the same catalog as one batch.

The provenance columns (``_kind``, ``_seq``, ``_pos``) live in the stored catalog versions and are
dropped from query results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.ingest import placeholder_name

ANNOUNCED, STORED, PLACEHOLDER = 2, 1, 0

SENSOR_COLUMNS = ("id", "gateway_id", "type_id", "name", "description", "created_at", "updated_at")
GATEWAY_COLUMNS = ("id", "environment_id", "name", "created_at", "updated_at")
PROVENANCE = ("_kind", "_seq", "_pos")


def with_provenance(catalog: DataFrame) -> DataFrame:
    """Add stored-row provenance to a catalog table that has none."""
    if "_kind" in catalog.columns:
        return catalog
    return catalog.select(
        "*", F.lit(STORED).alias("_kind"), F.lit(None).cast("long").alias("_seq"), F.lit(None).cast("int").alias("_pos")
    )


def _rank(kind, seq, pos):
    """Orderable merge rank: higher wins."""
    return F.struct(
        kind.alias("k"),
        F.when(kind == ANNOUNCED, seq).when(kind == PLACEHOLDER, -seq).otherwise(F.lit(0)).alias("s"),
        F.when(kind == ANNOUNCED, pos).otherwise(F.lit(0)).alias("p"),
    )


def merge_sensors(current: DataFrame, announced: DataFrame, new_readings: DataFrame) -> DataFrame:
    """The sensor catalog after one batch: announced sensors upserted, unknown publishers registered.

    ``current`` is the catalog before the batch (with or without provenance), ``announced`` the
    batch's announced devices and ``new_readings`` the batch's readings. Returns the contract
    columns plus provenance.
    """
    cur = with_provenance(current).select(*SENSOR_COLUMNS, *PROVENANCE, F.lit(True).alias("_cur"))
    last = announced.groupBy("sensor_id").agg(
        F.max(F.struct("seq", "pos", "gateway_id", "type_id", "name", "arrival")).alias("_a")
    )
    ann = last.select(
        F.col("sensor_id").alias("id"),
        F.col("_a.gateway_id").alias("gateway_id"),
        F.col("_a.type_id").alias("type_id"),
        F.col("_a.name").alias("name"),
        F.lit(None).cast("string").alias("description"),
        F.col("_a.arrival").alias("created_at"),
        F.col("_a.arrival").alias("updated_at"),
        F.lit(ANNOUNCED).alias("_kind"),
        F.col("_a.seq").alias("_seq"),
        F.col("_a.pos").alias("_pos"),
        F.lit(False).alias("_cur"),
    )
    first = new_readings.groupBy("sensor_id").agg(F.min(F.struct("id", "created_at")).alias("_p"))
    ph = first.select(
        F.col("sensor_id").alias("id"),
        F.lit(None).cast("string").alias("gateway_id"),
        F.lit(None).cast("int").alias("type_id"),
        placeholder_name(F.col("sensor_id")).alias("name"),
        F.lit(None).cast("string").alias("description"),
        F.col("_p.created_at").alias("created_at"),
        F.col("_p.created_at").alias("updated_at"),
        F.lit(PLACEHOLDER).alias("_kind"),
        F.col("_p.id").alias("_seq"),
        F.lit(None).cast("int").alias("_pos"),
        F.lit(False).alias("_cur"),
    )
    allrows = cur.unionByName(ann).unionByName(ph)
    rank = _rank(F.col("_kind"), F.col("_seq"), F.col("_pos"))
    merged = allrows.groupBy("id").agg(
        F.max(F.struct(rank.alias("r"), *[F.col(c) for c in SENSOR_COLUMNS if c != "id"], *PROVENANCE)).alias("_w"),
        F.max(F.when(F.col("_cur"), F.struct(F.col("description").alias("d"))))["d"].alias("_desc"),
    )
    return merged.select(
        "id",
        F.col("_w.gateway_id").alias("gateway_id"),
        F.col("_w.type_id").alias("type_id"),
        F.col("_w.name").alias("name"),
        F.when(F.col("_w._kind") == ANNOUNCED, F.col("_desc")).otherwise(F.col("_w.description")).alias("description"),
        F.col("_w.created_at").alias("created_at"),
        F.col("_w.updated_at").alias("updated_at"),
        F.col("_w._kind").alias("_kind"),
        F.col("_w._seq").alias("_seq"),
        F.col("_w._pos").alias("_pos"),
    )


def gateway_candidates(decoded: DataFrame) -> DataFrame:
    """Gateways named by valid identifications (their name) or valid logs (a placeholder name)."""
    v = decoded.filter(F.col("reason").isNull() & F.col("branch").isin("identification", "log"))
    name = F.when(F.col("branch") == "identification", F.col("gateway_name")).otherwise(placeholder_name(F.col("gateway_id")))
    return v.select(F.col("gateway_id").alias("id"), name.alias("name"), "seq", "arrival")


def merge_gateways(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """The gateway catalog after one batch: stored gateways unchanged, new ones from their first message."""
    cur = with_provenance(current).select(*GATEWAY_COLUMNS, *PROVENANCE)
    first = candidates.groupBy("id").agg(F.min(F.struct("seq", "name", "arrival")).alias("_g"))
    new = first.select(
        "id",
        F.lit(None).cast("int").alias("environment_id"),
        F.col("_g.name").alias("name"),
        F.col("_g.arrival").alias("created_at"),
        F.col("_g.arrival").alias("updated_at"),
        F.lit(PLACEHOLDER).alias("_kind"),
        F.col("_g.seq").alias("_seq"),
        F.lit(None).cast("int").alias("_pos"),
    )
    rank = _rank(F.col("_kind"), F.col("_seq"), F.col("_pos"))
    merged = cur.unionByName(new).groupBy("id").agg(
        F.max(F.struct(rank.alias("r"), *[F.col(c) for c in GATEWAY_COLUMNS if c != "id"], *PROVENANCE)).alias("_w")
    )
    return merged.select("id", *[F.col(f"_w.{c}").alias(c) for c in GATEWAY_COLUMNS if c != "id"],
                         *[F.col(f"_w.{c}").alias(c) for c in PROVENANCE])


def default_id(namespace: str, name: Column) -> Column:
    """The name-based UUID (version 5) of ``name``: the same however often a task is run again."""
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace.replace("-", ""))), F.encode(name, "UTF-8")))
    # Two bits of the fourth group are fixed.
    variant = F.substring(F.lower(F.hex(F.conv(F.substring(digest, 17, 1), 16, 10).cast("long").bitwiseAND(3).bitwiseOR(8))), 1, 1)
    return F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.concat(F.lit("5"), F.substring(digest, 14, 3)),
                       F.concat(variant, F.substring(digest, 18, 3)), F.substring(digest, 21, 12))


def supplied_devices(gateways: DataFrame, sensors: DataFrame, namespace: str, at: Column) -> tuple[DataFrame, DataFrame]:
    """Catalog rows, with ``ref``, for devices that are supplied without ids.

    ``gateways`` has ref, environment_id and name, ``sensors`` ref, gateway_ref, type_id, name and description,
    where ``ref`` is what the supplier calls the device. Its id follows from ``namespace``, the UUID of the
    import, and ``ref``, so sensors find their gateway without a join. Rows that share a ref are one device.
    """
    gateway, sensor = (default_id(namespace, F.concat(F.lit(kind), F.col(ref))) for kind, ref in (("gateway ", "ref"), ("sensor ", "ref")))
    of_gateway = default_id(namespace, F.concat(F.lit("gateway "), F.col("gateway_ref")))
    stamps = at.alias("created_at"), at.alias("updated_at")
    new_gateways = gateways.dropDuplicates(["ref"]).select("ref", gateway.alias("id"), "environment_id", "name", *stamps)
    new_sensors = sensors.dropDuplicates(["ref"]).select(
        "ref", sensor.alias("id"), F.when(F.col("gateway_ref").isNotNull(), of_gateway).alias("gateway_id"), "type_id", "name", "description", *stamps)
    return new_gateways, new_sensors


def contract_sensors(catalog: DataFrame) -> DataFrame:
    return catalog.select(*SENSOR_COLUMNS)


def contract_gateways(catalog: DataFrame) -> DataFrame:
    return catalog.select(*GATEWAY_COLUMNS)


def catalog_changes(before: DataFrame, announced: DataFrame, merged: DataFrame) -> DataFrame:
    """Sensor ids a batch added or changed: announced_new, placeholder_new or reannounced."""
    counts = announced.groupBy(F.col("sensor_id").alias("id")).agg(F.count(F.lit(1)).alias("announcements"))
    old = before.select("id", F.lit(True).alias("_old"))
    j = merged.select("id", "_kind").join(old, "id", "left").join(counts, "id", "left")
    change = (
        F.when(F.col("_old").isNull() & F.col("announcements").isNotNull(), F.lit("announced_new"))
        .when(F.col("_old").isNull(), F.lit("placeholder_new"))
        .when(F.col("announcements").isNotNull(), F.lit("reannounced"))
    )
    return j.select(F.col("id").alias("sensor_id"), change.alias("change"),
                    F.coalesce(F.col("announcements"), F.lit(0)).cast("long").alias("announcements")
                    ).filter(F.col("change").isNotNull())


def readings_typed_by_batch(stored_readings: DataFrame, before: DataFrame, merged: DataFrame) -> DataFrame:
    """Stored readings whose sensor had no type before the batch and has one after it."""
    after = merged.filter(F.col("type_id").isNotNull()).select(F.col("id").alias("sensor_id"), "type_id")
    typed_before = before.filter(F.col("type_id").isNotNull()).select(F.col("id").alias("sensor_id"))
    gained = after.join(typed_before, "sensor_id", "left_anti")
    return stored_readings.select("id", "sensor_id").join(gained, "sensor_id", "inner").select("id", "sensor_id", "type_id")


def moved_sensors(announced: DataFrame, sensors: DataFrame) -> DataFrame:
    """Sensors seen under two or more gateways across announcements and the catalog."""
    pairs = announced.select("sensor_id", "gateway_id").unionByName(
        sensors.filter(F.col("gateway_id").isNotNull()).select(F.col("id").alias("sensor_id"), "gateway_id")
    ).filter(F.col("gateway_id").isNotNull()).distinct()
    gws = pairs.groupBy("sensor_id").agg(F.sort_array(F.collect_list("gateway_id")).alias("gateways"))
    counts = announced.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("announcements"))
    return gws.filter(F.size("gateways") >= 2).join(counts, "sensor_id", "left").select(
        "sensor_id", "gateways", F.coalesce(F.col("announcements"), F.lit(0)).cast("long").alias("announcements")
    )


def gateway_last_seen(decoded: DataFrame, stored_gateways: DataFrame) -> DataFrame:
    """Per gateway of the merged catalog, its valid messages in the batch and the last arrival second.

    One grouped pass over the batch gives, per gateway, the message count, the last arrival and
    the first identification or log that would register it; the catalog merge and the result
    both read that one summary, so the batch is decoded once.
    """
    v = decoded.filter(F.col("reason").isNull() & F.col("gateway_id").isNotNull())
    registers = F.col("branch").isin("identification", "log")
    name = F.when(F.col("branch") == "identification", F.col("gateway_name")).otherwise(placeholder_name(F.col("gateway_id")))
    per = v.groupBy("gateway_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("arrival").alias("last_seen"),
        F.min(F.when(registers, F.struct("seq", name.alias("name"), "arrival"))).alias("_first"),
    )
    cands = per.filter(F.col("_first").isNotNull()).select(
        F.col("gateway_id").alias("id"), F.col("_first.name").alias("name"), F.col("_first.seq").alias("seq"),
        F.col("_first.arrival").alias("arrival"))
    catalog = merge_gateways(stored_gateways, cands).select(F.col("id").alias("gateway_id"))
    return catalog.join(per.select("gateway_id", "messages", "last_seen"), "gateway_id", "left").select(
        "gateway_id", F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages"), "last_seen"
    )
