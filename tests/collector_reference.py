"""Plain-Python statement of the collector's rules, row by row, to test the Spark jobs against."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from string import hexdigits

LOCAL = timezone(timedelta(hours=8))


def first_log_param(body: str) -> str | None:
    for part in body.split("&"):
        name, _, value = part.partition("=")
        if name == "logString":
            return value
    return None


def form_decode(raw: str) -> str | None:
    data, out, i = raw.encode("utf-8"), bytearray(), 0
    while i < len(data):
        c = data[i]
        if c == 0x25:
            pair = data[i + 1:i + 3]
            if len(pair) != 2 or not all(chr(x) in hexdigits for x in pair):
                return None
            out.append(int(pair, 16))
            i += 3
        else:
            out.append(0x20 if c == 0x2B else c)
            i += 1
    try:
        return out.decode("utf-8")
    except UnicodeDecodeError:
        return None


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def json_object(text: str):
    try:
        value = json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def classify(upload_id: int, body: str, received_ms: int) -> dict:
    raw = first_log_param(body)
    if raw is None:
        return {"upload_id": upload_id, "reason": "no_log_param"}
    log = form_decode(raw)
    if log is None:
        return {"upload_id": upload_id, "reason": "bad_encoding"}
    obj = json_object(log)
    if obj is None:
        return {"upload_id": upload_id, "reason": "bad_json", "log": log}
    obj = {k: v for k, v in obj.items() if k != "ts"}
    obj["ts"] = received_ms
    text = json.dumps(obj, ensure_ascii=False)
    by_type = obj.get("type") == "startup"
    return {"upload_id": upload_id, "reason": None, "log": log, "stamped": obj,
            "topic": "app_startup" if "startup" in text else "app_event",
            "topic_by_type": "app_startup" if by_type else "app_event",
            "log_date": datetime.fromtimestamp(received_ms / 1000, LOCAL).strftime("%Y-%m-%d")}
