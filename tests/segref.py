"""A plain-Python statement of the segment directory rules, used as a brute-force check."""

from __future__ import annotations

import base64
import json
import re

NAME = re.compile(r"^[0-9]{20}(\.START|\.END)?$")
B64 = re.compile(r"^([A-Za-z0-9_-]{4})*([A-Za-z0-9_-]{2}==|[A-Za-z0-9_-]{3}=)?$")


def roles(paths):
    out, dirs = {}, {}
    for p in paths:
        d, n = p.rsplit("/", 1)
        if NAME.match(n) and n[:20] != "0" * 20:
            dirs.setdefault(d, []).append(n)
        else:
            out[p] = (d, "ignored", None)
    for d, names in dirs.items():
        starts = [n for n in names if n.endswith(".START")]
        ends = [n for n in names if n.endswith(".END")]
        for n in names:
            if starts and ends:
                role = "corrupt"
            elif starts and n < max(starts):
                role = "superseded"
            elif ends and (n > min(ends) or n == min(ends)[:20]):
                role = "superseded"
            else:
                role = "live"
            out[f"{d}/{n}"] = (d, role, int(n[:20]))
    return out


def varint_records(buf):
    recs, pos = [], 0
    while pos < len(buf):
        n = shift = 0
        while True:
            if pos >= len(buf) or shift > 63:
                return None
            b = buf[pos]
            pos += 1
            n |= (b & 0x7F) << shift
            if b < 0x80:
                break
            shift += 7
        if pos + n > len(buf):
            return None
        recs.append(buf[pos:pos + n])
        pos += n
    return recs


def json_records(buf):
    text = buf.decode("utf-8", "replace")
    if not text.endswith("\n"):
        return None
    recs = []
    for line in text[:-1].split("\n"):
        try:
            obj, _ = json.JSONDecoder().raw_decode(line.lstrip(" \t\r"))
        except ValueError:
            return None
        if not isinstance(obj, dict) or not isinstance(obj.get("data"), str):
            return None
        t = obj["data"]
        if t[:1] == "+":
            recs.append(t[1:].encode())
        elif t[:1] == "$" and B64.match(t[1:]):
            recs.append(base64.urlsafe_b64decode(t[1:]))
        else:
            return None
    return recs


def decode(listing):
    """(records {(log, idx): [(data, path)]}, bad paths, both-marker paths) of a listing [(path, content)]."""
    r = roles([p for p, _ in listing])
    records, bad, both = {}, set(), set()
    for path, content in listing:
        d, role, start = r[path]
        if role == "corrupt":
            both.add(path)
        if role != "live" or not content:
            continue
        fmt = d.rsplit("/", 2)[-2]
        recs = varint_records(bytes(content)) if fmt == "binary" else json_records(bytes(content))
        if recs is None:
            bad.add(path)
            continue
        log = d.rsplit("/", 1)[-1]
        for i, data in enumerate(recs):
            records.setdefault((log, start + i), []).append((data, path))
    return r, records, bad, both
