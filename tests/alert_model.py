"""A plain-Python model of the running system: messages and commands one by one, rules judged at every tick."""

from __future__ import annotations

import datetime as dt
import re

from message_model import model, number

EPOCH, CONDITIONS = dt.datetime(1970, 1, 1), ("IGUAL", "MENOR_QUE", "MAIOR_QUE")


def tick_after(time, seconds=600):
    micros = (time - EPOCH) // dt.timedelta(microseconds=1)
    return EPOCH + dt.timedelta(seconds=-(-micros // (seconds * 1_000_000)) * seconds)


def fires(condition, threshold, value):
    threshold = number(threshold) if isinstance(threshold, str) else None
    if value is None or threshold is None:
        return False
    return {"IGUAL": value == threshold, "MENOR_QUE": value < threshold, "MAIOR_QUE": value > threshold}.get(condition, False)


def fired(readings, sensors, rules, labels):
    """(rule id, type, value) of the rules that fire; readings maps sensors to their latest (time, id, value)."""
    latest = {}
    for sensor, reading in readings.items():
        type_id, name = sensors.get(sensor, (None, None))
        if type_id in (1, 2, 6) and (type_id not in latest or reading[:2] > latest[type_id][0][:2]):
            latest[type_id] = reading, name
    for rule, (sensor, condition, value) in rules.items():
        label = labels.get(sensor)
        types = [t for t in (1, 2, 6) if t in latest and latest[t][1] is not None and latest[t][1].upper() == label]
        if label is not None and types and fires(condition, value, latest[types[0]][0][2]):
            yield rule, types[0], latest[types[0]][0][2]


def apply_rule_command(command, rules, labels, next_id):
    """One create or delete request, as a row; returns the next rule id."""
    if "sensor" in command:
        sensors = [s for s, label in labels.items() if command["sensor"] == f"/{label}"]
        value, condition = command["value"] or "", (command["condition"] or "")[1:]
        if sensors and command["condition"] == f"/{condition}" and condition in CONDITIONS and re.fullmatch(r"/[0-9]+(\.[0-9]+)?", value) and len(value) <= 13:
            rules[next_id] = sensors[0], condition, value[1:]
            return next_id + 1
    elif re.fullmatch(r"/[0-9]+", command["rule_id"] or ""):
        rules.pop(int(command["rule_id"][1:]), None)
    return next_id


def live_alerts(tables):
    """(tick, rule, type, value, recipients) over tables given as lists of rows."""
    landed = [(r["seq"], r["received_at"], bytes(r["payload"])) for r in tables["raw_messages"]]
    parts, received = model(landed), {seq: at for seq, at, _ in landed}
    events = [(received[r[0]], 0, ("reading", r)) for r in parts["readings"]] + [(received[d[0]], 0, ("device", d)) for d in parts["devices"]]
    events.sort(key=lambda e: (e[0], e[2][1][:2] if e[2][0] == "device" else (e[2][1][0],)))
    readings = {}
    for r in tables["readings"]:
        readings[r["sensor_id"]] = max(readings.get(r["sensor_id"], (EPOCH, -1, None)), (r["created_at"], r["id"], r["value"]), key=lambda x: x[:2])
    sensors = {s["id"]: (s["type_id"], s["name"]) for s in tables["sensors"]}
    labels = {r["sensor_id"]: r["label"] for r in tables["sensor_labels"]}
    rules = {r["id"]: (r["sensor_id"], r["condition"], r["value"]) for r in tables["alert_rules"]}
    next_id = max(rules, default=0) + 1
    commands = sorted([r.asDict() for r in tables["rule_requests"]] + [r.asDict() for r in tables["delete_requests"]], key=lambda r: r["seq"])
    stored = {s["code"] for s in tables["subscribers"]}
    active = sum(s["active"] is True for s in tables["subscribers"])
    tick, end, done = tick_after(min(received.values())), tick_after(max(received.values())), 0
    while tick <= end:
        while done < len(events) and events[done][0] <= tick:
            kind, r = events[done][2]
            if kind == "reading":
                readings[r[1]] = max(readings.get(r[1], (EPOCH, -1, None)), (r[4], r[0], r[2]), key=lambda x: x[:2])
            else:
                sensors[r[3]] = r[6], r[4]
            done += 1
        last = max((r["seq"] for r in tables["rule_requests"] if r["requested_at"] <= tick), default=-1)
        while commands and commands[0]["seq"] <= last:
            next_id = apply_rule_command(commands.pop(0), rules, labels, next_id)
        recipients = active + len({r["code"] for r in tables["subscriber_requests"] if r["requested_at"] <= tick and r["code"] is not None} - stored)
        yield from ((tick, *found, recipients) for found in fired(readings, sensors, rules, labels))
        tick += dt.timedelta(seconds=600)
