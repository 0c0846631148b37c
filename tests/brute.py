"""Plain-Python replays of the message rules, row by row, for checking the Spark jobs on
small tables."""

from __future__ import annotations

import json
from collections import defaultdict

OPS = ("c", "u", "d", "r")


def _whole(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -(2 ** 63) <= v < 2 ** 63


def _env_ok(obj) -> bool:
    if not isinstance(obj, dict) or obj.get("op") not in OPS:
        return False
    row = obj.get("before") if obj["op"] == "d" else obj.get("after")
    return isinstance(row, dict) and _whole(row.get("id"))


def load(value):
    if value is None:
        return None, "tombstone"
    try:
        obj = json.loads(bytes(value).decode("utf-8") if not isinstance(value, str) else value)
    except (UnicodeDecodeError, ValueError):
        return None, "invalid"
    if not isinstance(obj, dict):
        return None, "invalid"
    if _env_ok(obj):
        return obj, "envelope"
    if isinstance(obj.get("payload"), dict) and _env_ok(obj["payload"]):
        return obj, "wrapped"
    if _whole(obj.get("id")):
        return obj, "flat"
    return obj, "invalid"


def _num(v):
    return v if _whole(v) else None


def _row(obj, fields):
    if not isinstance(obj, dict):
        return {f: None for f in fields}
    return {f: (obj.get(f) if f != "id" else _num(obj.get(f))) for f in fields}


def parse(records, fields, key_field="key", value_field="value"):
    """One dict per message with shape, op, id, lsn, ts and before/after rows."""
    out = []
    for r in records:
        obj, shape = load(r[value_field])
        m = {"topic": r.get("topic"), "partition": r.get("partition"), "offset": r.get("offset"),
             "timestamp": r.get("timestamp"), "key": r[key_field], "value": r[value_field], "shape": shape,
             "op": None, "id": None, "lsn": None, "tx_id": None, "ts_ms": None, "source_ts_ms": None,
             "schema": None, "table": None, "before": _row(None, fields), "after": _row(None, fields),
             "raw_after": None}
        if shape in ("envelope", "wrapped"):
            e = obj if shape == "envelope" else obj["payload"]
            src = e.get("source") if isinstance(e.get("source"), dict) else {}
            m.update(op=e["op"], lsn=_num(src.get("lsn")), tx_id=_num(src.get("txId")),
                     ts_ms=_num(e.get("ts_ms")), source_ts_ms=_num(src.get("ts_ms")),
                     schema=src.get("schema"), table=src.get("table"),
                     before=_row(e.get("before"), fields), after=_row(e.get("after"), fields),
                     raw_after=e.get("after"))
            m["id"] = m["before"]["id"] if m["op"] == "d" else m["after"]["id"]
        elif shape == "flat":
            m.update(op="u", after=_row(obj, fields), id=_num(obj.get("id")), raw_after=obj)
        elif shape == "tombstone":
            k = r[key_field]
            try:
                kj = json.loads(bytes(k).decode("utf-8") if not isinstance(k, str) else k) if k is not None else None
            except (UnicodeDecodeError, ValueError):
                kj = None
            m["id"] = _num(kj.get("id")) if isinstance(kj, dict) else None
        out.append(m)
    return out


def ordered_by_key(msgs):
    """Valid messages per id with their effective log position, in state order."""
    groups = defaultdict(list)
    for m in msgs:
        if m["shape"] != "invalid":
            groups[m["id"]].append(m)
    for k, ms in groups.items():
        ms.sort(key=lambda m: m["offset"])
        last = None
        for m in ms:
            if m["lsn"] is not None:
                last = m["lsn"]
            m["eff_lsn"] = m["lsn"] if m["lsn"] is not None else last
        ms.sort(key=lambda m: (m["eff_lsn"] if m["eff_lsn"] is not None else -(2 ** 63), m["offset"]))
    return groups


def live(m) -> bool:
    return m["shape"] == "flat" or (m["shape"] in ("envelope", "wrapped") and m["op"] in ("c", "u", "r"))


def current(msgs, fields):
    out = {}
    for k, ms in ordered_by_key(msgs).items():
        last = ms[-1]
        if live(last):
            out[k] = tuple(last["after"][f] for f in fields if f != "id") + (last["eff_lsn"],)
    return out
