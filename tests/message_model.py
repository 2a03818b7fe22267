"""A plain-Python, one-message-at-a-time model of message decoding, used to check the Spark jobs.

It follows the documented rules directly with ``json`` and ``datetime`` and is only run on small
inputs in tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

NUMBER_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DEVICE_TIME = re.compile(r"([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\..*)?", re.S)
DRIVERS = {"temperature": 1, "humidity": 2, "conductivity": 3, "ph": 4, "pressure": 5, "wind": 6}


def _reject_constant(name):
    raise ValueError(name)


def decode(payload: bytes):
    text = payload.decode("utf-8", "ignore")
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str):
        t = v.strip(" \t\n\r\x0b\x0c")
        if not NUMBER_TEXT.fullmatch(t):
            return None
        x = float(t)
    else:
        return None
    return x if math.isfinite(x) else None


def round_tenth(x):
    if abs(x) >= 1e14:
        return x + 0.0
    return round(x, 1) + 0.0


def device_time(v):
    if not isinstance(v, str):
        return None
    m = DEVICE_TIME.fullmatch(v)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def gateway_uuid(obj):
    g = obj.get("gateway")
    if isinstance(g, dict) and isinstance(g.get("uuid"), str):
        return g["uuid"]
    return None


def classify(payload: bytes):
    """(msg_type, branch, reason, obj) for one payload."""
    obj = decode(payload)
    if obj is None:
        return None, "dropped", "malformed_json", None
    t = obj.get("type")
    msg_type = t if isinstance(t, str) else None
    branch = msg_type if msg_type in ("publication", "identification", "log") else "dropped"
    if branch == "dropped":
        return msg_type, branch, "unknown_type", obj
    if branch == "publication" and not isinstance(obj.get("uuid"), str):
        return msg_type, branch, "missing_id", obj
    if branch in ("log", "identification") and gateway_uuid(obj) is None:
        return msg_type, branch, "missing_id", obj
    if branch == "publication" and obj.get("data") is not None and number(obj["data"]) is None:
        return msg_type, branch, "bad_value", obj
    if device_time(obj.get("gathered_at")) is None:
        return msg_type, branch, "bad_timestamp", obj
    return msg_type, branch, None, obj


def to_second(ts: dt.datetime) -> dt.datetime:
    return ts.replace(microsecond=0)


def model(rows):
    """rows: iterable of (seq, received_at, payload). Returns dict of lists keyed by output."""
    seen = {}
    for seq, received_at, payload in rows:
        seen.setdefault(seq, (received_at, payload))
    out = {"route": [], "rejects": [], "readings": [], "logs": [], "devices": [], "valid": [], "elements": []}
    for seq in sorted(seen):
        received_at, payload = seen[seq]
        msg_type, branch, reason, obj = classify(payload)
        out["route"].append((seq, received_at, msg_type, branch))
        if reason:
            out["rejects"].append((seq, received_at, reason))
            continue
        g = obj.get("gateway")
        gname = g.get("name") if isinstance(g, dict) and isinstance(g.get("name"), str) else None
        out["valid"].append((seq, received_at, branch, gateway_uuid(obj), gname))
        if branch == "publication":
            x = obj.get("data")
            value = None if x is None else round_tenth(number(x))
            out["readings"].append((seq, obj["uuid"], value, device_time(obj["gathered_at"]), to_second(received_at)))
        elif branch == "log":
            msg = obj.get("data") if isinstance(obj.get("data"), str) else None
            out["logs"].append((seq, gateway_uuid(obj), msg, device_time(obj["gathered_at"])))
        elif branch == "identification":
            devices = obj.get("devices")
            if isinstance(devices, list):
                for pos, d in enumerate(devices):
                    drv = d.get("driver") if isinstance(d, dict) else None
                    ok = isinstance(d, dict) and isinstance(d.get("uuid"), str) and isinstance(drv, str) and drv in DRIVERS
                    out["elements"].append((seq, drv if isinstance(drv, str) else None, ok))
                    if not ok:
                        continue
                    name = d.get("name")
                    out["devices"].append((seq, pos, gateway_uuid(obj), d["uuid"],
                                           name if isinstance(name, str) or name is None else str(name),
                                           drv, DRIVERS[drv], to_second(received_at)))
    return out
