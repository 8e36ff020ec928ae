"""Row-at-a-time Python statement of the route rules, used only as a brute-force check in tests.

It reads the same route specification rows and judges each delivery with the standard library JSON
parser, independently of the Spark expressions under test.
"""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal

TIME_PREFIX = re.compile(r"[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+")
WHOLE = re.compile(r"[+-]?[0-9]+\Z")
DECIMAL_TEXT = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\Z")
TEAM_Q = re.compile(r"[0-9]+(\|[0-9]+)?\Z")
I32 = (-(2**31), 2**31 - 1)
I64 = (-(2**63), 2**63 - 1)


class Dup(Exception):
    pass


class Num:
    """A JSON number literal kept as text, so integers, decimals and exponents stay apart."""

    def __init__(self, text: str):
        self.text = text

    @property
    def is_integer_literal(self) -> bool:
        return re.fullmatch(r"-?[0-9]+", self.text) is not None

    @property
    def is_exponent(self) -> bool:
        return "e" in self.text or "E" in self.text

    def as_decimal(self) -> Decimal:
        return Decimal(self.text)


def _pairs(pairs):
    d = {}
    for k, v in pairs:
        if k in d:
            raise Dup(k)
        d[k] = v
    return d


def _reject_constant(name):
    raise ValueError(name)


def parse(text: str | None):
    """Return (ok, value). Duplicate keys at any depth, NaN and Infinity make the parse fail."""
    if text is None:
        return False, None
    try:
        return True, json.loads(
            text,
            object_pairs_hook=_pairs,
            parse_int=Num,
            parse_float=Num,
            parse_constant=_reject_constant,
        )
    except (ValueError, Dup, RecursionError):
        return False, None


def _render_number(n: Num) -> str:
    if n.is_exponent:
        f = float(n.text)
        return repr(f)
    d = n.as_decimal()
    if n.is_integer_literal:
        return str(int(d))
    d = d.normalize()
    s = format(d, "f")
    return s


def render(v) -> str:
    """Compact JSON with sorted keys and numbers in shortest form."""
    if v is None:
        return "null"
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, Num):
        return _render_number(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, list):
        return "[" + ",".join(render(x) for x in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + render(v[k]) for k in sorted(v)) + "}"
    raise TypeError(type(v))


def _in(lo_hi, x):
    return lo_hi[0] <= x <= lo_hi[1]


def convert(kind: str, v):
    """Return (ok, value, extra)."""
    if kind == "text":
        if isinstance(v, str):
            return True, v, None
        return True, render(v), None
    if v is None:
        return False, None, None
    if kind == "time":
        if isinstance(v, str) and TIME_PREFIX.match(v):
            return True, v, None
        return False, None, None
    if kind == "str":
        return (True, v, None) if isinstance(v, str) else (False, None, None)
    if kind in ("int", "long"):
        rng = I32 if kind == "int" else I64
        if isinstance(v, Num):
            if v.is_exponent:
                f = float(v.text)
                if not math.isfinite(f):
                    return False, None, None
                x = int(f)
            else:
                x = int(v.as_decimal())
            return (True, x, None) if _in(rng, x) else (False, None, None)
        if isinstance(v, str) and WHOLE.match(v):
            x = int(v)
            return (True, x, None) if _in(rng, x) else (False, None, None)
        return False, None, None
    if kind == "double":
        if isinstance(v, Num):
            f = float(v.text)
        elif isinstance(v, str) and DECIMAL_TEXT.match(v):
            f = float(v.strip())
        else:
            return False, None, None
        return (True, f, None) if math.isfinite(f) else (False, None, None)
    if kind == "textint":
        if isinstance(v, Num) and v.is_integer_literal:
            x = int(v.text)
        elif isinstance(v, str) and WHOLE.match(v):
            x = int(v)
        else:
            return False, None, None
        return (True, x, None) if _in(I32, x) else (False, None, None)
    if kind == "node_step":
        if isinstance(v, str) and "_" in v:
            node, step = v.split("_", 1)
            return True, node, step
        return False, None, None
    if kind == "team_question":
        if isinstance(v, str) and TEAM_Q.match(v):
            parts = v.split("|")
            nums = [int(p) for p in parts]
            if not all(_in(I64, x) for x in nums):
                return False, None, None
            if len(nums) == 2:
                return True, nums[1], nums[0]
            return True, nums[0], None
        return False, None, None
    raise ValueError(kind)


def build_routes(spec_rows):
    routes = {}
    for r in spec_rows:
        routes.setdefault(r["route_name"], []).append(r)
    out = []
    for name in sorted(routes):
        rows = sorted(routes[name], key=lambda d: d["field_position"])
        seen, fields = set(), []
        for d in rows:
            if d["field_position"] in seen:
                continue
            seen.add(d["field_position"])
            fields.append(d)
        head = fields[0]
        types = {d["type_value"] for d in rows if d["type_value"] is not None}
        out.append(
            {
                "name": name,
                "topic": head["topic"],
                "type_value": min(types) if types else None,
                "fold_case": bool(head["fold_case"]),
                "fields": fields,
            }
        )
    return out


def route_row(route, obj):
    """Judge an object for a route: (reason or None, row dict)."""
    row, extras = {}, {}
    reason = None
    for f in route["fields"]:
        key = f["field_key"].lower() if route["fold_case"] else f["field_key"]
        out = f["output_name"]
        if key not in obj:
            if f["required"] and reason is None:
                reason = f"missing:{f['field_key']}"
            row[out] = f["default_text"] if f["default_text"] is not None else None
            if f["kind"] == "node_step":
                extras["step"] = None
            if f["kind"] == "team_question":
                extras["team_question_id"] = None
            continue
        v = obj[key]
        if v is None and f["kind"] != "text":
            ok, val, extra = False, None, None
        else:
            ok, val, extra = convert(f["kind"], v)
        if not ok and reason is None:
            reason = f"invalid:{f['field_key']}"
        row[out] = val if ok else None
        if f["kind"] == "node_step":
            extras["step"] = extra
        if f["kind"] == "team_question":
            extras["team_question_id"] = extra
    row.update(extras)
    c_time = row.get("c_time")
    row["c_date"] = c_time[:10] if isinstance(c_time, str) else None
    return reason, row


def judge(routes, topic, value: bytes | None):
    """Return (outcome, reason, {route_name: row}) for one delivery."""
    topic_routes = [r for r in routes if r["topic"] == topic]
    if not topic_routes:
        return "unrouted", None, {}
    text = value.decode("utf-8", errors="replace") if value is not None else None
    ok, obj = parse(text)
    if not ok or not isinstance(obj, dict):
        return "rejected", "malformed_json", {}
    typed = any(r["type_value"] is not None for r in topic_routes)
    type_text = None
    if "messageTypeId" in obj:
        t = obj["messageTypeId"]
        if typed and not isinstance(t, str):
            return "rejected", "bad_type_key", {}
        if isinstance(t, str):
            type_text = t
    takers = [r for r in topic_routes if r["type_value"] is None or r["type_value"] == type_text]
    if not takers:
        return "unrouted", None, {}
    first_reason, accepted, rows = None, None, {}
    for r in takers:
        doc = obj
        if r["fold_case"]:
            ok2, doc = parse(text.lower())
            if not ok2:
                if first_reason is None:
                    first_reason = "malformed_json"
                continue
        reason, row = route_row(r, doc)
        if reason is None:
            rows[r["name"]] = row
            if accepted is None:
                accepted = r["name"]
        elif first_reason is None:
            first_reason = reason
    if accepted is not None:
        return accepted, None, rows
    return "rejected", first_reason, rows
