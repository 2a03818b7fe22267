"""Rule and subscriber management from bot requests, as table operations.

The bot's dialogue becomes request tables: each create, delete or start request is a row, and
each command is a function from the current tables and the requests to new tables plus a
per-request status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import number_from_text
from gaugeflow.functions.times import to_second
from gaugeflow.operators.alerts import CONDITIONS
from gaugeflow.operators.numbering import number_rows

RULE_COLUMNS = ("id", "sensor_id", "type_id", "condition", "value", "created_at", "updated_at")

# A threshold token: '/' then digits with an optional '.digits', at most 12 characters after '/'.
VALUE_TOKEN = r"^/[0-9]+(\.[0-9]+)?\z"
MAX_VALUE_CHARS = 12

# A rule id token: '/' then digits only.
ID_TOKEN = r"^/[0-9]+\z"


def validate_rule_requests(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Each create request with a true status and, when ok, its sensor id, condition and value."""
    lab = labels.select(F.concat(F.lit("/"), F.col("label")).alias("_token"), F.col("sensor_id").alias("_sid"))
    j = requests.join(lab, requests.sensor == lab._token, "left")
    cond_ok = F.coalesce(F.col("condition").isin(*[f"/{c}" for c in CONDITIONS]), F.lit(False))
    value_ok = F.coalesce(
        F.col("value").rlike(VALUE_TOKEN) & (F.length(F.col("value")) - 1 <= MAX_VALUE_CHARS), F.lit(False)
    )
    status = (
        F.when(F.col("_sid").isNull(), F.lit("bad_sensor"))
        .when(~cond_ok, F.lit("bad_condition"))
        .when(~value_ok, F.lit("bad_value"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    return j.select(
        "seq",
        "requested_at",
        status.alias("status"),
        F.when(ok, F.col("_sid")).alias("sensor_id"),
        F.when(ok, F.substring(F.col("condition"), 2, 1 << 20)).alias("condition"),
        F.when(ok, F.substring(F.col("value"), 2, 1 << 20)).alias("value"),
    )


def _max_id(df: DataFrame):
    return df.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()


def new_rules(validated: DataFrame, rules: DataFrame, after: int | None = None) -> DataFrame:
    """Rules created by the ok requests, in seq order; ids follow ``after``, or else the greatest existing id."""
    ok = validated.filter(F.col("status") == "ok")
    numbered = number_rows(ok, [F.col("seq")], "_n")
    created = to_second(F.col("requested_at"))
    return numbered.select(
        (F.col("_n") + (_max_id(rules) if after is None else F.lit(after))).cast("long").alias("id"),
        "sensor_id",
        F.lit(None).cast("int").alias("type_id"),
        "condition",
        "value",
        created.alias("created_at"),
        created.alias("updated_at"),
        F.col("seq").alias("_request_seq"),
    )


def create_rules(requests: DataFrame, labels: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules table after appending the valid create requests."""
    created = new_rules(validate_rule_requests(requests, labels), rules)
    return rules.select(*RULE_COLUMNS).unionByName(created.select(*RULE_COLUMNS))


def list_rules(rules: DataFrame, labels: DataFrame) -> DataFrame:
    """Rules for display: the sensor's label when it has one, else its id."""
    lab = labels.select(F.col("sensor_id").alias("_lsid"), "label")
    j = rules.join(lab, rules.sensor_id == lab._lsid, "left")
    return j.select("id", F.coalesce(F.col("label"), F.col("sensor_id")).alias("sensor"), "condition", "value")


def report_pages(listing: DataFrame, page_size: int = 30) -> DataFrame:
    """Number the listing by ascending id and cut it into pages of ``page_size`` rows."""
    numbered = number_rows(listing, [F.col("id")], "_n")
    page = (F.floor((F.col("_n") - 1) / F.lit(page_size)) + 1).cast("int")
    return numbered.select(page.alias("page"), "id", "sensor", "condition", "value")


def parse_delete_requests(requests: DataFrame) -> DataFrame:
    """Delete requests with the rule id they name (NULL when the token is invalid)."""
    digits = F.substring(F.col("rule_id"), 2, 1 << 20)
    value = F.when(F.coalesce(F.col("rule_id").rlike(ID_TOKEN), F.lit(False)), F.expr("try_cast(substring(rule_id, 2) as bigint)"))
    return requests.select("seq", value.alias("rule_id_value"), digits.alias("_digits"))


def delete_rules(requests: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcome per request, surviving rules). Of repeated valid requests only the first deletes."""
    parsed = parse_delete_requests(requests)
    first = parsed.filter(F.col("rule_id_value").isNotNull()).groupBy("rule_id_value").agg(F.min("seq").alias("_first"))
    hit = first.join(rules.select(F.col("id").alias("rule_id_value")).distinct(), "rule_id_value", "left_semi")
    j = parsed.join(hit, "rule_id_value", "left")
    outcome = (
        F.when(F.col("rule_id_value").isNull(), F.lit("invalid"))
        .when(F.col("_first") == F.col("seq"), F.lit("deleted"))
        .otherwise(F.lit("not_found"))
    )
    outcomes = j.select("seq", "rule_id_value", outcome.alias("outcome"))
    survivors = rules.join(hit.select(F.col("rule_id_value").alias("id")), "id", "left_anti")
    return outcomes, survivors


def apply_commands(create_requests: DataFrame, delete_requests: DataFrame, labels: DataFrame,
                   rules: DataFrame, after: int | None = None) -> DataFrame:
    """Create and delete requests applied together in seq order; the final rules table.

    A delete removes a rule that exists at its point in the sequence: a stored rule, or one
    created by a request with a lower seq. So each rule has a seq from which it exists, and it is
    deleted when some valid delete for its id comes after that point.
    """
    created = new_rules(validate_rule_requests(create_requests, labels), rules, after)
    existing = rules.select(*RULE_COLUMNS, F.lit(None).cast("long").alias("_from")).unionByName(
        created.select(*RULE_COLUMNS, F.col("_request_seq").alias("_from"))
    )
    valid = parse_delete_requests(delete_requests).filter(F.col("rule_id_value").isNotNull()).select(
        F.col("rule_id_value").alias("id"), F.col("seq").alias("_dseq")
    )
    starts = existing.select("id", "_from")
    gone = starts.join(valid, "id", "inner").filter(F.col("_from").isNull() | (F.col("_dseq") > F.col("_from"))).select("id").distinct()
    return existing.join(gone, "id", "left_anti").select(*RULE_COLUMNS)


def duplicate_rules(rules: DataFrame) -> DataFrame:
    """Rules repeating the same sensor, condition and numeric threshold."""
    thr = number_from_text(F.col("value"))
    v = rules.filter(F.coalesce(F.col("condition").isin(*CONDITIONS), F.lit(False))).select(
        "id", "sensor_id", "condition", thr.alias("threshold")
    ).filter(F.col("threshold").isNotNull())
    g = v.groupBy("sensor_id", "condition", "threshold").agg(
        F.sort_array(F.collect_list("id")).alias("rule_ids"), F.count(F.lit(1)).alias("copies")
    )
    return g.filter(F.col("copies") >= 2)


def rules_per_label(listing: DataFrame) -> DataFrame:
    return listing.groupBy("sensor", "condition").agg(F.count(F.lit(1)).alias("rules"))


def register_subscribers(requests: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Subscribers after the start requests: unseen codes join as active, once, in first-request order."""
    firsts = requests.filter(F.col("code").isNotNull()).groupBy("code").agg(F.min(F.struct("seq", "requested_at")).alias("_f"))
    unseen = firsts.join(subscribers.select("code"), "code", "left_anti").select(
        "code", F.col("_f.seq").alias("seq"), F.col("_f.requested_at").alias("requested_at")
    )
    numbered = number_rows(unseen, [F.col("seq")], "_n")
    new = numbered.select(
        (F.col("_n") + _max_id(subscribers)).alias("id"),
        "code",
        F.lit(True).alias("active"),
        to_second(F.col("requested_at")).alias("created_at"),
    )
    return subscribers.select("id", "code", "active", "created_at").unionByName(new)


def duplicate_subscriber_codes(subscribers: DataFrame) -> DataFrame:
    g = subscribers.groupBy("code").agg(
        F.sort_array(F.collect_list("id")).alias("subscriber_ids"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.coalesce(F.col("active"), F.lit(False))).alias("active_rows"),
    )
    return g.filter(F.col("_n") >= 2).select("code", "subscriber_ids", "active_rows")
