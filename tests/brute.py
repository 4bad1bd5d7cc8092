"""Brute-force Python versions of the decoding rules, to check the Spark jobs against.

They read the Parquet tables with pyarrow and decode each message one at a time
with the standard ``json`` module, which accepts bare NaN like the topic producers.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq

TOPIC = "md.bars.eod"
PRICES = ("open", "high", "low", "close")
UTC = dt.timezone.utc

_DATETIME = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})")
_DATE = re.compile(r"(\d{4})-(\d{2})-(\d{2})")
_ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})")


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def parse_time(text):
    if not isinstance(text, str):
        return None
    try:
        if m := _DATETIME.fullmatch(text):
            return dt.datetime(*map(int, m.groups()), tzinfo=UTC)
        if m := _DATE.fullmatch(text):
            return dt.datetime(*map(int, m.groups()), tzinfo=UTC)
        if m := _ISO.fullmatch(text):
            *parts, zone = m.groups()
            if zone == "Z":
                offset = dt.timedelta(0)
            else:
                sign = 1 if zone[0] == "+" else -1
                offset = sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
            return dt.datetime(*map(int, parts), tzinfo=dt.timezone(offset)).astimezone(UTC)
    except ValueError:
        return None
    return None


def load_json(value):
    if value is None:
        return None
    try:
        doc = json.loads(bytes(value).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    return doc if isinstance(doc, dict) else None


def _number(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def _integer(v, bits=64):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def decode(message: dict) -> dict:
    key = message["key"]
    key_text = bytes(key).decode("utf-8") if key is not None else None
    doc = load_json(message["value"])
    out = {"partition": message["partition"], "offset": message["offset"], "timestamp": message["timestamp"]}
    if doc is None:
        out.update({f: None for f in ("id", "time", *PRICES, "volume")})
        out["symbol"] = key_text
        return out
    for p in PRICES:
        out[p] = _number(doc.get(p))
    out["volume"] = _integer(doc.get("volume"))
    out["time"] = parse_time(doc.get("time"))
    out["id"] = doc.get("id") if isinstance(doc.get("id"), str) else None
    sym = doc.get("symbol")
    out["symbol"] = sym if isinstance(sym, str) else key_text
    return out


def decoded(data_dir: str) -> list[dict]:
    return [decode(m) for m in rows(data_dir, "bar_messages") if m["topic"] == TOPIC]


def valid(bars: list[dict]) -> list[dict]:
    return [b for b in bars if b["symbol"] is not None and b["id"] is not None and b["time"] is not None]


def current(bars: list[dict]) -> dict:
    """(symbol, id) -> the bar of the last message in (timestamp, offset) order."""
    best = {}
    for b in valid(bars):
        k = (b["symbol"], b["id"])
        if k not in best or (b["timestamp"], b["offset"]) > (best[k]["timestamp"], best[k]["offset"]):
            best[k] = b
    return best


def same_float(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
