"""A plain-Python statement of the JSON field rules, used as a brute-force check."""

from __future__ import annotations

import decimal
import json
import math


def java_double_text(d: float) -> str:
    """The JVM's text for a double: plain between 1e-3 and 1e7, else d.dddE<n>."""
    if d == 0:
        return "-0.0" if math.copysign(1.0, d) < 0 else "0.0"
    sign = "-" if d < 0 else ""
    t = decimal.Decimal(repr(abs(d))).normalize()
    _, digits, exp = t.as_tuple()
    digs = "".join(map(str, digits))
    if 1e-3 <= abs(d) < 1e7:
        s = format(t, "f")
        if "." not in s:
            s += ".0"
    else:
        s = f"{digs[0]}.{digs[1:] or '0'}E{len(digs) - 1 + exp}"
    return sign + s


def _reject_constant(name):
    raise ValueError(name)


def value_text(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return java_double_text(v)
    if isinstance(v, str):
        return v
    return ""


def parse(payload: bytes, fields):
    """(status, {field: text}) with status ok / missing_field / not_object / blank / malformed."""
    s = payload.decode("utf-8", "replace").lstrip(" \t\r\n")
    if s == "":
        return "blank", {}
    try:
        obj, _ = json.JSONDecoder(parse_constant=_reject_constant).raw_decode(s)
    except ValueError:
        return "malformed", {}
    if not isinstance(obj, dict):
        return "not_object", {}
    texts = {f: value_text(obj[f]) for f in fields if f in obj}
    return ("ok" if len(texts) == len(fields) else "missing_field"), texts
