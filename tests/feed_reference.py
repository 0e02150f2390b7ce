"""A plain-Python parser of feed lines, written from the parsing rules, used as
a brute-force reference for the Spark parser."""

from __future__ import annotations

import datetime as dt
import re

FEED_COLUMNS = {
    "users": [("id", "bigint"), ("chat_name", "string"), ("registration_dt", "timestamp"),
              ("country", "string"), ("age", "bigint")],
    "groups": [("id", "bigint"), ("admin_id", "bigint"), ("group_name", "string"),
               ("registration_dt", "timestamp"), ("is_private", "boolean")],
    "dialogs": [("message_id", "bigint"), ("message_ts", "timestamp"), ("message_from", "bigint"),
                ("message_to", "bigint"), ("message", "string"), ("message_group", "bigint")],
    "group_log": [("group_id", "bigint"), ("user_id", "bigint"), ("user_id_from", "bigint"),
                  ("event", "string"), ("event_dt", "timestamp")],
}
REQUIRED = {"users": {"id"}, "groups": {"id", "admin_id"},
            "dialogs": {"message_id", "message_ts", "message_from", "message_to"},
            "group_log": {"group_id", "user_id"}}
WIDTHS = {"users": {"chat_name": 200, "country": 200}, "groups": {"group_name": 100},
          "dialogs": {"message": 1000}, "group_log": {"event": 20}}


def split_fields(text: str) -> list[str] | None:
    """Fields of a line, or None when its quote layout is wrong."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, parts = i + 1, []
            while True:
                k = text.find('"', j)
                if k < 0:
                    return None
                if k + 1 < n and text[k + 1] == '"':
                    parts.append(text[j:k] + '"')
                    j = k + 2
                    continue
                parts.append(text[j:k])
                i = k + 1
                break
            if i < n and text[i] != ",":
                return None
            fields.append("".join(parts))
        else:
            k = text.find(",", i)
            end = n if k < 0 else k
            value = text[i:end]
            if '"' in value:
                return None
            fields.append(value)
            i = end
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


def _typed(value: str, typ: str):
    """(ok, typed value) for a non-empty field."""
    if typ == "bigint":
        if not re.fullmatch(r"-?[0-9]+", value):
            return False, None
        v = int(value)
        return (-(1 << 63) <= v < (1 << 63)), v
    if typ == "timestamp":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", value):
            return False, None
        try:
            return True, dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
    if typ == "boolean":
        low = value.lower()
        return low in ("true", "false", "t", "f", "1", "0"), low in ("true", "t", "1")
    return True, value


def parse(feed: str, line: str):
    """None for a skipped line, ('ok', values) or ('reject', reason, column)."""
    cols = FEED_COLUMNS[feed]
    text = line[:-1] if line.endswith("\r") else line
    if text.strip() == "" or text == ",".join(c for c, _ in cols):
        return None
    fields = split_fields(text)
    if fields is None or len(fields) != len(cols):
        return ("reject", "field_count", None)
    values = [None if f == "" else f for f in fields]
    typed = []
    for (name, typ), v in zip(cols, values):
        if v is None:
            typed.append(None)
            continue
        ok, t = _typed(v, typ)
        if not ok:
            return ("reject", "bad_type", name)
        typed.append(t)
    for (name, _), v in zip(cols, values):
        if name in REQUIRED[feed] and v is None:
            return ("reject", "null_value", name)
    for (name, _), v in zip(cols, values):
        w = WIDTHS[feed].get(name)
        if w is not None and v is not None and len(v) > w:
            return ("reject", "too_long", name)
    return ("ok", typed)


def feed_of(path: str) -> str:
    return re.search(r"(?:^|/)landing/([^/]+)/", path).group(1)
