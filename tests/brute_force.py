"""Plain-Python statement of the feed rules, used to check the Spark jobs.

It works row by row over small tables with the standard library only:
strict UTF-8 decoding, strict JSON (no NaN/Infinity) and datetime checks.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import re

TOPICS = ("commits", "messages", "submissions")
FIELDS = {
    "commits": ("team_id", "user_id", "commit_msg"),
    "messages": ("team_id", "user_id", "message_text", "sentiment"),
    "submissions": ("team_id", "challenge_id", "status"),
}
TIME_RE = re.compile(
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?(?:Z|[+-][0-9]{2}:[0-9]{2})?"
)
EPOCH = dt.datetime(1970, 1, 1)


class Written(float):
    """A number with its text as sent."""

    def __new__(cls, text):
        self = super().__new__(cls, text)
        self.text = text
        return self


def _reject_constant(name):
    raise ValueError(name)


def records(rows):
    """First row per (topic, partition, offset), in first-seen order."""
    out = {}
    for r in rows:
        out.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return out


def text_of(value):
    if value is None:
        return None
    try:
        return value.decode("utf-8")
    except UnicodeDecodeError:
        return None


def valid_of(value):
    if value is None:
        return None
    return text_of(value) is not None


def parse(value):
    """The payload object, or None when the value is not one JSON object."""
    s = text_of(value)
    if s is None:
        return None
    try:
        obj = json.loads(s, parse_constant=_reject_constant, parse_float=Written, parse_int=lambda s: Written(s) if s == "-0" else int(s))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def field(obj, name):
    if name not in obj or obj[name] is None:
        return None
    v = obj[name]
    if isinstance(v, str):
        return v
    if isinstance(v, Written):
        return v.text
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def event_time(raw):
    if raw is None:
        return None, "missing"
    m = TIME_RE.fullmatch(raw)
    if not m:
        return None, "bad_timestamp"
    date, hh, mm, ss, frac = m.groups()
    try:
        y, mo, d = (int(x) for x in date.split("-"))
        t = dt.datetime(y, mo, d, int(hh), int(mm), int(ss), int((frac or "").ljust(6, "0")))
    except ValueError:
        return None, "bad_timestamp"
    return t, "ok"


def classify(rec):
    """(reason or None, payload object or None) of one record."""
    if rec["topic"] not in TOPICS:
        return "unknown_topic", None
    obj = parse(rec["value"])
    if obj is None:
        return "malformed_payload", None
    raw = field(obj, "timestamp")
    if raw is not None and event_time(raw)[1] != "ok":
        return "bad_timestamp", obj
    return None, obj


def decoded(rows, table, alias=False):
    """Expected decode_<table> rows as tuples (partition, offset, *cols, timestamp)."""
    out = []
    for (topic, part, off), rec in records(rows).items():
        if topic != table:
            continue
        reason, obj = classify(rec)
        if reason:
            continue
        vals = []
        for f in FIELDS[table]:
            v = field(obj, f)
            if f == "challenge_id" and alias and v is None:
                v = field(obj, "track")
            vals.append(v)
        out.append((part, off, *vals, event_time(field(obj, "timestamp"))[0]))
    return out


def quarantine(rows):
    out = []
    for key, rec in records(rows).items():
        reason, _ = classify(rec)
        if reason:
            out.append((*key, reason, rec["value"]))
    return out


def payload_texts(rows):
    return [(*k, text_of(r["value"]), valid_of(r["value"])) for k, r in records(rows).items()]


def event_times(rows):
    out = []
    for k, r in records(rows).items():
        if k[0] not in TOPICS:
            continue
        obj = parse(r["value"])
        if obj is None:
            continue
        raw = field(obj, "timestamp")
        t, status = event_time(raw)
        out.append((*k, raw, t, status))
    return out


def counts(keys_list):
    return collections.Counter(keys_list)


def timed(rows):
    """(topic, partition, offset, send_time_utc_naive, event_time) of accepted timed records."""
    out = []
    for k, r in records(rows).items():
        reason, obj = classify(r)
        if reason or k[0] not in TOPICS:
            continue
        t, _ = event_time(field(obj, "timestamp"))
        if t is None:
            continue
        send = r["timestamp"]
        if send.tzinfo is not None:
            send = send.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append((*k, send, t))
    return out


def _micros(d):
    delta = d - EPOCH
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def lateness(rows):
    bands = [("under_1s", 1_000_000), ("under_1m", 60_000_000), ("under_1h", 3_600_000_000),
             ("under_1d", 86_400_000_000)]
    groups = collections.defaultdict(list)
    for topic, _, _, send, t in timed(rows):
        d = _micros(send) - _micros(t)
        if d < 0:
            b = "early"
        else:
            b = next((n for n, bound in bands if d < bound), "over_1d")
        groups[(topic, b)].append(d)
    return [(t, b, len(v), max(v) / 1e6) for (t, b), v in groups.items()]


def out_of_order(rows, thresholds=(10, 60, 600, 3600)):
    per_part = collections.defaultdict(list)
    for topic, part, off, _, t in timed(rows):
        per_part[(topic, part)].append((off, _micros(t)))
    lags = collections.defaultdict(list)
    for (topic, _), recs in per_part.items():
        recs.sort()
        best = None
        for _, t in recs:
            lags[topic].append(max(0, best - t) if best is not None else 0)
            best = t if best is None else max(best, t)
    out = []
    for topic, ls in lags.items():
        for th in thresholds:
            out.append((topic, th, sum(1 for x in ls if x > th * 1_000_000), max(ls) / 1e6))
    return out


def window_counts(rows, size_s, slide_s):
    """rows: (time or None, *keys). Returns Counter of (start, end, *keys)."""
    c = collections.Counter()
    size, slide = size_s * 1_000_000, slide_s * 1_000_000
    for t, *keys in rows:
        if t is None:
            continue
        us = _micros(t)
        k = us // slide
        while k * slide > us - size:
            start = EPOCH + dt.timedelta(microseconds=k * slide)
            c[(start, start + dt.timedelta(microseconds=size), *keys)] += 1
            k -= 1
    return c
