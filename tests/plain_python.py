"""Plain-Python statements of the decoding and coercion rules, used to check the Spark queries.

They walk every landed response one by one with the json module, which is
only workable for small test tables; the Spark queries must give the same
rows.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import Decimal, InvalidOperation

SNAPSHOT_FIELDS = (
    "id", "symbol", "name", "image", "current_price", "market_cap", "total_volume",
    "high_24h", "low_24h", "price_change_24h", "price_change_percentage_24h", "last_updated",
)
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
_INVALID = object()


def _strict_constant(name):
    raise ValueError(f"not JSON: {name}")


def decode(body):
    """The JSON value of a body with floats kept as text, or _INVALID."""
    if body is None:
        return _INVALID
    try:
        return json.loads(body, parse_float=str, parse_constant=_strict_constant)
    except ValueError:
        return _INVALID


def as_text(value):
    """A JSON leaf as the text a string-typed reader gives; None for null."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"))
    return str(value)


def to_double(text) -> float:
    if text is None or not NUMBER.fullmatch(text):
        return 0.0
    value = float(text)
    return value if math.isfinite(value) else 0.0


def to_long(text) -> int:
    if text is None or not NUMBER.fullmatch(text):
        return 0
    try:
        value = int(Decimal(text))
    except (InvalidOperation, OverflowError):
        return 0
    return value if LONG_MIN <= value <= LONG_MAX else 0


def whole_seconds(ts: dt.datetime) -> dt.datetime:
    return ts.replace(microsecond=0)


def utc_naive(ts: dt.datetime) -> dt.datetime:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def parse_time(text, load_ts: dt.datetime) -> dt.datetime:
    if text is not None:
        try:
            return whole_seconds(utc_naive(dt.datetime.fromisoformat(text.strip())))
        except ValueError:
            pass
    return load_ts


def ms_to_date(ms: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=ms // 86_400_000)


def accepted_snapshot(row) -> list | None:
    if row["endpoint"] != "markets" or row["status"] != 200:
        return None
    value = decode(row["body"])
    return value if isinstance(value, list) else None


def accepted_history(row) -> list | None:
    if row["endpoint"] != "market_chart" or row["status"] != 200:
        return None
    value = decode(row["body"])
    if isinstance(value, dict) and isinstance(value.get("prices"), list):
        return value["prices"]
    return None


def reason(row) -> str | None:
    if row["status"] != 200:
        return "http_status"
    value = decode(row["body"])
    if row["endpoint"] == "markets":
        return None if isinstance(value, list) else "malformed_body"
    if row["endpoint"] == "market_chart":
        if not isinstance(value, dict):
            return "malformed_body"
        return None if isinstance(value.get("prices"), list) else "no_prices"
    return "malformed_body"


def load_time(row) -> dt.datetime:
    return whole_seconds(utc_naive(row["fetched_at"]))


def element_fields(element) -> dict:
    if not isinstance(element, dict):
        return {name: None for name in SNAPSHOT_FIELDS}
    return {name: as_text(element.get(name)) for name in SNAPSHOT_FIELDS}


def readable_pair(pair):
    """(ts_ms, price) of a prices element, or None when its first item is not a 64-bit integer."""
    if not isinstance(pair, list) or not pair:
        return None
    first = pair[0]
    if isinstance(first, bool) or not isinstance(first, int) or not LONG_MIN <= first <= LONG_MAX:
        return None
    second = pair[1] if len(pair) > 1 else None
    return first, to_double(as_text(second))


def market_row(row, position, element):
    """(raw quote tuple or None, reject reason or None) for one snapshot element."""
    f = element_fields(element)
    cap, volume = to_long(f["market_cap"]), to_long(f["total_volume"])
    if f["id"] in (None, ""):
        return None, "missing_id"
    if cap < 0 or volume < 0:
        return None, "negative_value"
    quote = (
        f["id"], f["symbol"] or "", f["name"] or "", f["image"] or "",
        to_double(f["current_price"]), cap, volume,
        to_double(f["high_24h"]), to_double(f["low_24h"]),
        to_double(f["price_change_24h"]), to_double(f["price_change_percentage_24h"]),
        parse_time(f["last_updated"], load_time(row)), load_time(row), position,
    )
    return quote, None


def once(rows):
    """One landing per response_id."""
    seen, out = set(), []
    for row in rows:
        if row["response_id"] not in seen:
            seen.add(row["response_id"])
            out.append(row)
    return out


def normalize_market(rows):
    out = []
    for row in rows:
        for position, element in enumerate(accepted_snapshot(row) or []):
            quote, _ = market_row(row, position, element)
            if quote is not None:
                out.append(quote)
    return out


def normalize_history(rows):
    out = []
    for row in rows:
        for position, pair in enumerate(accepted_history(row) or []):
            readable = readable_pair(pair)
            if readable is not None:
                out.append((ms_to_date(readable[0]), readable[1], row["coin_id"], load_time(row), position))
    return out


def snapshot_elements(rows):
    """(row, position, element) of every element of every accepted snapshot, once per response."""
    for row in once(rows):
        for position, element in enumerate(accepted_snapshot(row) or []):
            yield row, position, element


def history_elements(rows):
    for row in once(rows):
        for position, pair in enumerate(accepted_history(row) or []):
            yield row, position, pair


def load_report(rows):
    out = []
    for row in once(rows):
        why = reason(row)
        loaded = rejected = 0
        if why is None and row["endpoint"] == "markets":
            for position, element in enumerate(accepted_snapshot(row)):
                quote, refused = market_row(row, position, element)
                loaded += quote is not None
                rejected += refused is not None
        elif why is None:
            loaded = sum(readable_pair(p) is not None for p in accepted_history(row))
        out.append(
            (row["response_id"], row["endpoint"], row["status"], "rejected" if why else "loaded", loaded, rejected)
        )
    return out
