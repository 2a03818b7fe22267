"""Plain-Python versions of the queries built on landed messages, written from their definitions.

They work on the lists produced by ``message_model.model`` and on stored tables read with
pyarrow, one row at a time, and are only run on small inputs in tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

PH = "temporary_name_"


def sensor_catalog(stored, devices, readings):
    """stored: list of dicts (sensors table). Returns {id: (gateway_id, type_id, name, description, created, updated)}."""
    cur = {r["id"]: (r["gateway_id"], r["type_id"], r["name"], r["description"], r["created_at"], r["updated_at"]) for r in stored}
    last = {}
    for seq, pos, gw, sid, name, drv, tid, arr in sorted(devices, key=lambda d: (d[0], d[1])):
        last[sid] = (gw, tid, name, arr)
    first_pub = {}
    for rid, sid, value, gathered, created in sorted(readings):
        first_pub.setdefault(sid, created)
    out = {}
    for sid in set(cur) | set(last) | set(first_pub):
        if sid in last:
            gw, tid, name, arr = last[sid]
            out[sid] = (gw, tid, name, cur[sid][3] if sid in cur else None, arr, arr)
        elif sid in cur:
            out[sid] = cur[sid]
        else:
            out[sid] = (None, None, PH + sid, None, first_pub[sid], first_pub[sid])
    return out


def gateway_catalog(stored, valid):
    cur = {r["id"]: (r["environment_id"], r["name"], r["created_at"], r["updated_at"]) for r in stored}
    out = dict(cur)
    for seq, received_at, branch, gw, gname in sorted(valid):
        if branch in ("identification", "log") and gw is not None and gw not in out:
            arr = received_at.replace(microsecond=0)
            out[gw] = (None, gname if branch == "identification" else PH + gw, arr, arr)
    return out


def catalog_changes(stored, devices, merged):
    before = {r["id"] for r in stored}
    counts = Counter(d[3] for d in devices)
    out = {}
    for sid in merged:
        if sid not in before:
            out[sid] = ("announced_new" if counts[sid] else "placeholder_new", counts[sid])
        elif counts[sid]:
            out[sid] = ("reannounced", counts[sid])
    return out


def readings_typed_by_batch(stored_readings, stored_sensors, merged):
    before = {r["id"]: r["type_id"] for r in stored_sensors}
    return sorted((r["id"], r["sensor_id"], merged[r["sensor_id"]][1]) for r in stored_readings
                  if before.get(r["sensor_id"]) is None and r["sensor_id"] in merged and merged[r["sensor_id"]][1] is not None)


def moved_sensors(devices, stored_sensors):
    gws = defaultdict(set)
    counts = Counter()
    for d in devices:
        counts[d[3]] += 1
        if d[2] is not None:
            gws[d[3]].add(d[2])
    for r in stored_sensors:
        if r["gateway_id"] is not None:
            gws[r["id"]].add(r["gateway_id"])
    return {s: (sorted(g, key=lambda x: x.encode()), counts[s]) for s, g in gws.items() if len(g) >= 2}


def announcement_history(devices):
    by = defaultdict(list)
    for d in devices:
        by[d[3]].append(d)
    out = []
    for sid, ds in by.items():
        ds.sort(key=lambda d: (d[0], d[1]))
        for i, d in enumerate(ds):
            nxt = ds[i + 1][7] if i + 1 < len(ds) else None
            out.append((sid, d[0], d[1], d[2], d[6], d[4], d[7], nxt))
    return sorted(out, key=str)


def gateway_last_seen(catalog, valid):
    per = defaultdict(list)
    for seq, received_at, branch, gw, _ in valid:
        if gw is not None:
            per[gw].append(received_at.replace(microsecond=0))
    return {g: (len(per[g]), max(per[g]) if per[g] else None) for g in catalog}


def reject_counts_daily(rejects):
    return Counter((r[1].date(), r[2]) for r in rejects)


def message_type_counts_daily(route, rejects):
    rej = {r[0] for r in rejects}
    c = defaultdict(lambda: [0, 0])
    for seq, received_at, msg_type, branch in route:
        k = (received_at.date(), branch)
        c[k][0] += 1
        c[k][1] += seq in rej
    return {k: tuple(v) for k, v in c.items()}


def gateway_traffic_daily(valid):
    c = defaultdict(lambda: [0, 0, 0])
    idx = {"publication": 0, "log": 1, "identification": 2}
    for seq, received_at, branch, gw, _ in valid:
        c[(gw, received_at.date())][idx[branch]] += 1
    return {k: tuple(v) for k, v in c.items()}


def busiest_gateways(valid, top=10):
    c = Counter(gw for _, _, _, gw, _ in valid if gw is not None)
    ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:top]
    return [(i + 1, g, n) for i, (g, n) in enumerate(ranked)]


def resent_publications(readings):
    g = defaultdict(list)
    for rid, sid, value, gathered, created in readings:
        g[(sid, gathered, value)].append(rid)
    return {k: (len(v), min(v), max(v)) for k, v in g.items() if len(v) >= 2}


def gateway_log_summary(logs):
    g = defaultdict(list)
    for lid, gw, msg, created in logs:
        g[gw].append((lid, msg, created))
    out = {}
    for gw, rows in g.items():
        last = max(rows)
        out[gw] = (len(rows), len({m for _, m, _ in rows if m is not None}), last[1], last[2])
    return out


def device_driver_census(elements):
    c = defaultdict(lambda: [0, 0])
    for seq, drv, ok in elements:
        c[drv][0] += 1
        c[drv][1] += ok
    return {k: tuple(v) for k, v in c.items()}


def day_of(ts: dt.datetime) -> dt.date:
    return ts.date()


def gateway_silences(valid, silence_seconds=1800):
    per = defaultdict(list)
    for seq, received_at, _, gw, _ in valid:
        if gw is not None:
            per[gw].append((received_at, seq))
    out = []
    for gw, rows in per.items():
        rows.sort()
        for (a, _), (b, _) in zip(rows, rows[1:]):
            quiet = (b - a) / dt.timedelta(seconds=1)
            if quiet > silence_seconds:
                out.append((gw, a, b, quiet))
    return sorted(out)
